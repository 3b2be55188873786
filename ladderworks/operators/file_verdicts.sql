-- Each snapshot file with its decoded document and the first check of the gate that it fails.
SELECT *,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements,
       CASE WHEN size_bytes < 10 THEN 'too_small'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'ARRAY' OR json_array_length(document) = 0 THEN 'not_a_list'
            WHEN json_type(document, '$[0].puuid') IS NULL THEN 'no_puuid' END AS first_failure
FROM (
  SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN text END AS document
  FROM (
    SELECT * EXCLUDE (content), octet_length(content) AS size_bytes, try(decode(content)) AS text FROM snapshot_files
  )
)
