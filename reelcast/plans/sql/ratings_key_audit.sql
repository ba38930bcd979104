SELECT split, imdb_id, coalesce(f.n, 0) AS n_films, coalesce(r.n, 0) AS n_ratings, coalesce(r.versions, 0) AS n_versions,
       n_films * greatest(n_ratings - 1, 0) AS extra_rows
FROM (SELECT split, imdb_id, count(*) AS n FROM films WHERE imdb_id IS NOT NULL GROUP BY ALL) f
FULL JOIN (
    SELECT split, imdb_id, count(*) AS n, count(DISTINCT [popularity2, rating, total_votes]) AS versions
    FROM ratings GROUP BY ALL
) r USING (split, imdb_id)
WHERE n_films != 1 OR n_ratings != 1
