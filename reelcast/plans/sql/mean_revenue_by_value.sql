SELECT column_name, x AS value, count(*) AS n_films, avg(revenue) AS mean_revenue
FROM numbers JOIN films USING (split, id)
WHERE column_name IN ('budget', 'runtime') AND x IS NOT NULL AND revenue IS NOT NULL
GROUP BY column_name, x
