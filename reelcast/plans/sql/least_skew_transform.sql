WITH candidates AS (
    SELECT column_name, transform, abs(coalesce(skewness, 0)) AS skew FROM skews
    WHERE n_outside = 0 AND transform IN ('identity', 'ln', 'ln1p') AND column_name != 'revenue'
    QUALIFY skew - min(skew) OVER (PARTITION BY column_name) < 1e-9
)
SELECT split, id, column_name, transform, y AS value
FROM transformed_numbers
JOIN (SELECT column_name, min(transform) AS transform FROM candidates GROUP BY column_name) USING (column_name, transform)
