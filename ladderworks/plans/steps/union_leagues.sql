SELECT DISTINCT * EXCLUDE (fetched_at, landed_at) FROM ladder_entries
WHERE league IN ('challenger', 'grandmaster', 'master')
