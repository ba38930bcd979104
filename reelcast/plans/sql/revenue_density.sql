WITH points AS (SELECT transform, y FROM transformed_numbers WHERE column_name = 'revenue' AND y IS NOT NULL),
curves AS (
    SELECT transform, stddev_samp(y) * pow(count(*), -0.2) AS h, min(y) - 3 * h AS low, max(y) + 3 * h AS high
    FROM points GROUP BY transform HAVING min(y) < max(y)
),
heights AS (
    SELECT transform, point, at_x, h, avg(exp(-pow((at_x - y) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS height
    FROM (SELECT *, low + (high - low) * point / 99 AS at_x FROM (SELECT *, unnest(range(100)) AS point FROM curves))
    JOIN points USING (transform)
    GROUP BY transform, point, at_x, h
)
SELECT transform, point::INT AS point, at_x AS "position", h AS bandwidth, if(height < 1e-20, 0, height) AS density
FROM heights
