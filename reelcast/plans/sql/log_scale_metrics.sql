SELECT model, count(score) AS n, avg(pow(score - y, 2)) AS mse, sqrt(mse) AS rmse,
       CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2
FROM model_scores
GROUP BY model
