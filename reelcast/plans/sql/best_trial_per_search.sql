SELECT search_id, n_trials, n_failed, best.* EXCLUDE (search_id)
FROM (SELECT search_id, count(*) AS n_trials, count(*) - count(loss) AS n_failed FROM decoded_trials GROUP BY search_id)
LEFT JOIN (
    SELECT * FROM decoded_trials WHERE loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY loss, trial_id) = 1
) best USING (search_id)
