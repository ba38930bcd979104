SELECT split, id,
       coalesce(budget, avg(budget) OVER ()) AS budget,
       coalesce(popularity, avg(popularity) OVER ()) AS popularity,
       coalesce(runtime, avg(runtime) OVER ()) AS runtime,
       coalesce(popularity2, avg(popularity2) OVER ()) AS popularity2,
       coalesce(rating, avg(rating) OVER ()) AS rating,
       coalesce(total_votes, avg(total_votes) OVER ()) AS total_votes,
       (list_count([avg(budget) OVER (), avg(popularity) OVER (), avg(runtime) OVER (), avg(popularity2) OVER (),
                    avg(rating) OVER (), avg(total_votes) OVER ()])
        - list_count([budget, popularity, runtime, popularity2, rating, total_votes]))::INT AS n_filled
FROM (
    SELECT * REPLACE (CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
                      CASE WHEN isfinite(runtime) THEN runtime END AS runtime)
    FROM rated_films
)
