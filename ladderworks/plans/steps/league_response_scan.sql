SELECT run_id, league, status, body FROM league_responses
WHERE league IN ('challenger', 'grandmaster', 'master')
QUALIFY row_number() OVER (PARTITION BY run_id, league ORDER BY fetched_at DESC, response_id DESC) = 1
