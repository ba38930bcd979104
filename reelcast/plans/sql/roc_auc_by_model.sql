SELECT model, count(*) FILTER (hit) AS n_positive, count(*) FILTER (NOT hit) AS n_negative,
       (sum(mid_rank) FILTER (hit) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT model, revenue >= 100000000 AS hit,
           rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
    FROM model_scores
)
GROUP BY model
