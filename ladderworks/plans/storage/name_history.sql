WITH daily AS (
  SELECT puuid, snapshot_date, summoner_name FROM player_snapshots
  QUALIFY row_number() OVER (PARTITION BY puuid, snapshot_date ORDER BY collected_at DESC, summoner_name) = 1
), starts AS (
  SELECT * FROM daily
  QUALIFY summoner_name IS DISTINCT FROM lag(summoner_name) OVER (PARTITION BY puuid ORDER BY snapshot_date)
)
SELECT puuid, CAST(row_number() OVER periods AS INTEGER) AS version, summoner_name, snapshot_date AS valid_from,
       lead(snapshot_date) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY puuid ORDER BY snapshot_date)
