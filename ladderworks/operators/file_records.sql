-- One typed row per object in every snapshot file that is a JSON array.
-- uses: file_verdicts
SELECT object_key, record_pos, ladder_id, snapshot_date,
       CASE WHEN json_type(e, '$.tier') = 'VARCHAR' THEN e ->> '$.tier' END AS tier,
       CASE WHEN json_type(e, '$.summonerName') = 'VARCHAR' THEN e ->> '$.summonerName' END AS summonerName,
       CASE WHEN json_type(e, '$.puuid') = 'VARCHAR' THEN e ->> '$.puuid' END AS puuid,
       CASE WHEN json_type(e, '$.leaguePoints') LIKE '%BIGINT'
            THEN try_cast(e ->> '$.leaguePoints' AS BIGINT) END AS leaguePoints,
       CASE WHEN json_type(e, '$.rank') = 'VARCHAR' THEN e ->> '$.rank' END AS rank,
       CASE WHEN json_type(e, '$.wins') LIKE '%BIGINT' THEN try_cast(e ->> '$.wins' AS BIGINT) END AS wins,
       CASE WHEN json_type(e, '$.losses') LIKE '%BIGINT' THEN try_cast(e ->> '$.losses' AS BIGINT) END AS losses
FROM (
  SELECT object_key, ladder_id, snapshot_date, unnest(elements) AS e, generate_subscripts(elements, 1) - 1 AS record_pos
  FROM file_verdicts
)
WHERE json_type(e) = 'OBJECT'
