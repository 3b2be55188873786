-- uses: file_verdicts
SELECT object_key, json_type(document, '$[0].puuid') IS NOT NULL AS passed FROM file_verdicts
