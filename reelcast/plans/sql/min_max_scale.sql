SELECT split, id,
       max(scaled) FILTER (column_name = 'budget') AS budget,
       max(scaled) FILTER (column_name = 'popularity') AS popularity,
       max(scaled) FILTER (column_name = 'runtime') AS runtime
FROM (
    SELECT *, if(low = high, 0 * abs(x), (x - low) / (high - low)) AS scaled
    FROM numbers
    LEFT JOIN (SELECT column_name, min(x) AS low, max(x) AS high FROM numbers WHERE split = 'train' GROUP BY ALL) USING (column_name)
)
GROUP BY split, id
