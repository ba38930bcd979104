WITH points AS (SELECT transform, y FROM transformed_numbers WHERE column_name = 'revenue' AND y IS NOT NULL),
layouts AS (
    SELECT transform, min(y) AS low, max(y) AS high,
           2 * (quantile_cont(y, 0.75) - quantile_cont(y, 0.25)) / pow(count(*), 1 / 3) AS h,
           least(50, CASE WHEN low = high THEN 1 WHEN h = 0 THEN floor(sqrt(count(*))) ELSE ceil((high - low) / h) END)::INT AS bins
    FROM points GROUP BY transform
),
counts AS (
    SELECT transform, CASE WHEN y = high THEN bins - 1 ELSE floor((y - low) * bins / (high - low)) END AS bin, count(*) AS n
    FROM points JOIN layouts USING (transform) GROUP BY ALL
)
SELECT transform, bin::INT AS bin, low + (high - low) * bin / bins AS lower_edge,
       low + (high - low) * (bin + 1) / bins AS upper_edge, coalesce(n, 0) AS n_films
FROM (SELECT *, unnest(range(bins)) AS bin FROM layouts) LEFT JOIN counts USING (transform, bin)
