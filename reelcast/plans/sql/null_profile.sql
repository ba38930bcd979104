SELECT column_name, n_rows, n_rows - n_present AS n_missing, n_missing / nullif(n_rows, 0) AS missing_share
FROM (
    UNPIVOT (
        SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (split, id, revenue, matched)))
        FROM (
            SELECT * REPLACE (CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
                              CASE WHEN isfinite(runtime) THEN runtime END AS runtime)
            FROM rated_films
        )
    ) ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present
)
