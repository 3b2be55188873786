-- uses: decoded_lookups
WITH latest AS (
  SELECT * FROM decoded_lookups WHERE summoner_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, lookup_id DESC) = 1
), changes AS (
  SELECT l.puuid, l.status, l.game_name, l.tag_line, l.fetched_at,
         CASE WHEN a.puuid IS NULL THEN 'inserted' ELSE 'updated' END AS action
  FROM latest l LEFT JOIN accounts a ON a.puuid = l.puuid
  WHERE a.status IS DISTINCT FROM 200 OR l.fetched_at > a.fetched_at
)
SELECT * FROM changes
UNION ALL
SELECT accounts.*, 'unchanged' FROM accounts ANTI JOIN changes USING (puuid)
