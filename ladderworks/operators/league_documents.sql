-- Each league response once, with its decoded entries or the defect of its body.
SELECT *, CASE WHEN status = 200 AND defect IS NULL THEN json_extract(document, '$.entries[*]') END AS entries
FROM (
  SELECT *,
         CASE WHEN status IS DISTINCT FROM 200 THEN NULL
              WHEN coalesce(body, '') = '' THEN 'empty'
              WHEN document IS NULL THEN 'not_json'
              WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(document, '$.entries') IS DISTINCT FROM 'ARRAY' THEN 'no_entries' END AS defect
  FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM league_responses)
)
