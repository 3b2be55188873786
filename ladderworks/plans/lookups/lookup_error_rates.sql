SELECT realm, date_trunc('hour', fetched_at) AS hour_start, count(*) AS lookups,
       count(*) FILTER (status = 200) AS ok,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status = 404) AS not_found,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (status IS NULL) AS no_answer,
       lookups - ok - throttled - not_found - server_error - no_answer AS other_error,
       (lookups - ok) / lookups AS failure_rate
FROM (SELECT DISTINCT * FROM account_responses)
LEFT JOIN collection_runs USING (run_id) LEFT JOIN ladders USING (ladder_id)
GROUP BY realm, hour_start
