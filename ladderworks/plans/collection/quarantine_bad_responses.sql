-- uses: league_documents, decoded_lookups
SELECT *, reason IN ('empty', 'not_json', 'not_object') AS fatal
FROM (
  SELECT 'league' AS source, response_id AS source_id, run_id, defect AS reason FROM league_documents
  UNION ALL
  SELECT 'account', lookup_id, run_id, defect FROM decoded_lookups
)
WHERE reason IS NOT NULL
