SELECT learner, setting, value, count(*) AS n_trials, avg(loss) AS mean_loss, min(loss) AS min_loss
FROM decoded_trials UNPIVOT (value FOR setting IN (learning_rate, n_trees, max_depth, subsample, colsample, min_leaf_rows))
WHERE loss IS NOT NULL
GROUP BY learner, setting, value
