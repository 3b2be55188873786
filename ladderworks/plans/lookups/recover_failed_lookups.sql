-- uses: decoded_lookups
SELECT f.lookup_id, f.run_id, f.puuid, g.summoner_name AS summonerName, g.fetched_at AS known_at
FROM (SELECT * FROM decoded_lookups WHERE status IS DISTINCT FROM 200) f
ASOF LEFT JOIN (
  SELECT * FROM decoded_lookups WHERE summoner_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY puuid, fetched_at ORDER BY lookup_id DESC) = 1
) g ON g.puuid = f.puuid AND f.fetched_at > g.fetched_at
