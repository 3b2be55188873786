SELECT run_id, puuid, status, body FROM account_responses
QUALIFY row_number() OVER (PARTITION BY run_id, puuid ORDER BY fetched_at DESC, lookup_id DESC) = 1
