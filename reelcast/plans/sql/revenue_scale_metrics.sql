SELECT model, count(score) AS n, sqrt(avg(pow(p - revenue, 2))) AS rmse, avg(pow(score - y, 2)) AS msle, sqrt(msle) AS rmsle,
       sqrt(avg(CASE WHEN p > 0 AND revenue > 0 THEN pow(ln(p) - ln(revenue), 2) END)) AS rmsle_plain,
       count(*) FILTER (p <= 0 OR revenue <= 0) AS n_outside
FROM (SELECT *, exp(score) - 1 AS p FROM model_scores)
GROUP BY model
