-- uses: file_verdicts
WITH objects AS (
  SELECT * FROM (SELECT snapshot_date, object_key, unnest(elements) AS e FROM file_verdicts) WHERE json_type(e) = 'OBJECT'
), fields AS (
  SELECT snapshot_date, object_key, unnest(json_keys(e)) AS field, unnest(json_type(e, '$.*')) AS stored_type
  FROM objects
), typed AS (
  SELECT *, CASE WHEN stored_type = 'VARCHAR' THEN 'string'
                 WHEN stored_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
                 ELSE lower(stored_type) END AS json_type
  FROM fields
)
SELECT snapshot_date, field, json_type, count(*) AS records, count(DISTINCT object_key) AS files,
       count(*) / (SELECT count(*) FROM objects o WHERE o.snapshot_date = t.snapshot_date) AS share,
       (field IN ('tier', 'summonerName', 'puuid', 'rank') AND json_type IN ('string', 'null'))
       OR (field IN ('leaguePoints', 'wins', 'losses') AND json_type IN ('number', 'null')) AS expected
FROM typed t
GROUP BY snapshot_date, field, json_type
