WITH RECURSIVE carried AS (
  SELECT DISTINCT summoner_name, puuid FROM player_snapshots
), links AS (
  SELECT DISTINCT x.puuid AS a, y.puuid AS b FROM carried x JOIN carried y USING (summoner_name) WHERE x.puuid <> y.puuid
), reachable AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b
)
SELECT a AS puuid, min(b) AS group_id, count(DISTINCT b) AS group_size, count(DISTINCT summoner_name) AS group_names
FROM reachable JOIN carried ON carried.puuid = b
GROUP BY a
