SELECT column_name, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean_value, min(x) AS min_value,
       max(x) AS max_value, CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(x) END AS skewness
FROM numbers
WHERE split = 'train' AND column_name IN ('budget', 'popularity', 'runtime', 'revenue')
GROUP BY column_name
