-- Each ladder's last run on the newest Seoul day.
SELECT ladder_id, run_id FROM collection_runs
WHERE CAST(started_at + INTERVAL 9 HOUR AS DATE) = (SELECT CAST(max(started_at) + INTERVAL 9 HOUR AS DATE) FROM collection_runs)
QUALIFY row_number() OVER (PARTITION BY ladder_id ORDER BY started_at DESC, run_id DESC) = 1
