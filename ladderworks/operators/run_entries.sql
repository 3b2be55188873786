-- Each run's entries under the cap that name a player, with that run's last lookup of the player.
-- uses: league_entries, decoded_lookups
WITH answers AS (
  SELECT response_id FROM league_documents
  WHERE league IN ('challenger', 'grandmaster', 'master')
  QUALIFY row_number() OVER (PARTITION BY run_id, league ORDER BY fetched_at DESC, response_id DESC) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY leaguePoints DESC, entry_pos) AS place,
         count(*) OVER (PARTITION BY response_id) AS league_size
  FROM league_entries JOIN answers USING (response_id)
), lookups AS (
  SELECT run_id, puuid, summoner_name, defect FROM decoded_lookups
  QUALIFY row_number() OVER (PARTITION BY run_id, puuid ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT *, CASE WHEN league = 'master' AND league_size > 100 THEN place ELSE entry_pos END AS sort_pos
FROM ranked LEFT JOIN lookups USING (run_id, puuid)
WHERE (league <> 'master' OR place <= 100) AND puuid <> ''
