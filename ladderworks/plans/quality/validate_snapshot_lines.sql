SELECT object_key, count(*) AS lines,
       count(*) FILTER (line_class = 'blank') AS blank,
       count(*) FILTER (line_class = 'not_json') AS not_json,
       count(*) FILTER (line_class = 'no_puuid') AS no_puuid,
       count(*) FILTER (line_class = 'valid') AS valid,
       min(line_no) FILTER (line_class IN ('not_json', 'no_puuid')) AS first_bad_line,
       first_bad_line IS NULL AND valid > 0 AS passed
FROM (
  SELECT *, CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
                 WHEN document IS NULL THEN 'not_json'
                 WHEN json_type(document, '$.puuid') IS NULL THEN 'no_puuid' ELSE 'valid' END AS line_class
  FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS document FROM snapshot_lines)
)
GROUP BY object_key
