SELECT *, min(best_loss) OVER (PARTITION BY search_id ORDER BY finished_on) AS best_so_far
FROM (
    SELECT search_id, make_timestamp(epoch_us(finished_at))::DATE AS finished_on, count(*) AS n_trials,
           count(*) - count(*) FILTER (isfinite(loss)) AS n_failed,
           min(loss) FILTER (isfinite(loss)) AS best_loss,
           first(trial_id ORDER BY loss, trial_id) FILTER (isfinite(loss)) AS best_trial_id
    FROM (SELECT DISTINCT * FROM search_trials)
    WHERE finished_at IS NOT NULL
    GROUP BY search_id, finished_on
)
