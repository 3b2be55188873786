-- One typed row per entry of every successful league response.
-- uses: league_documents
SELECT response_id, run_id, league, fetched_at, entry_pos,
       CASE WHEN json_type(e, '$.puuid') = 'VARCHAR' THEN e ->> '$.puuid' END AS puuid,
       coalesce(CASE WHEN json_type(e, '$.leaguePoints') LIKE '%BIGINT'
                     THEN try_cast(e ->> '$.leaguePoints' AS BIGINT) END, 0) AS leaguePoints,
       CASE WHEN json_type(e, '$.rank') = 'VARCHAR' THEN e ->> '$.rank' END AS rank,
       CASE WHEN json_type(e, '$.wins') LIKE '%BIGINT' THEN try_cast(e ->> '$.wins' AS BIGINT) END AS wins,
       CASE WHEN json_type(e, '$.losses') LIKE '%BIGINT' THEN try_cast(e ->> '$.losses' AS BIGINT) END AS losses
FROM (
  SELECT response_id, run_id, league, fetched_at, unnest(entries) AS e, generate_subscripts(entries, 1) - 1 AS entry_pos
  FROM league_documents
)
