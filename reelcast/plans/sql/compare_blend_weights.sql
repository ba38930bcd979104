SELECT candidate, count(*) AS n, sqrt(avg(pow(s - ln(1 + revenue::DOUBLE), 2))) AS rmsle,
       sqrt(avg(pow(exp(s) - 1 - revenue, 2))) AS rmse, row_number() OVER (ORDER BY rmsle, candidate)::INT AS place
FROM (
    SELECT revenue, a, b, c, 0.6 * a + 0.2 * b + 0.2 * c AS blend_60, 0.8 * a + 0.1 * b + 0.1 * c AS blend_80
    FROM scores WHERE split = 'train' AND revenue >= 0 AND a + b + c IS NOT NULL
) UNPIVOT (s FOR candidate IN (a, b, c, blend_60, blend_80))
GROUP BY candidate
