-- Each name lookup once, with its decoded name or the defect of its body.
SELECT *,
       CASE WHEN game_name <> '' AND tag_line <> '' THEN game_name || '#' || tag_line END AS summoner_name,
       CASE WHEN status IS DISTINCT FROM 200 THEN NULL
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(game_name, '') = '' OR coalesce(tag_line, '') = '' THEN 'incomplete_name' END AS defect
FROM (
  SELECT *,
         CASE WHEN json_type(document, '$.gameName') = 'VARCHAR' THEN document ->> '$.gameName' END AS game_name,
         CASE WHEN json_type(document, '$.tagLine') = 'VARCHAR' THEN document ->> '$.tagLine' END AS tag_line
  FROM (
    SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document FROM account_responses
  )
)
