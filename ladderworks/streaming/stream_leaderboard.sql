WITH peaks AS (
  SELECT * FROM player_snapshots WHERE league_points IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ladder_id, puuid ORDER BY league_points DESC, snapshot_date, summoner_name) = 1
)
SELECT ladder_id,
       CAST(row_number() OVER (PARTITION BY ladder_id ORDER BY league_points DESC, snapshot_date, puuid) AS INTEGER) AS place,
       puuid, summoner_name AS summonerName, league_points AS peak_points, snapshot_date AS peak_date
FROM peaks
QUALIFY place <= 5
