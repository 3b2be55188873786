-- The runs that used a successful response with an unreadable body.
-- uses: run_entries
SELECT run_id FROM run_entries WHERE defect IN ('empty', 'not_json', 'not_object')
UNION
SELECT run_id FROM league_documents
WHERE league IN ('challenger', 'grandmaster', 'master')
QUALIFY row_number() OVER (PARTITION BY run_id, league ORDER BY fetched_at DESC, response_id DESC) = 1
    AND defect IN ('empty', 'not_json', 'not_object')
