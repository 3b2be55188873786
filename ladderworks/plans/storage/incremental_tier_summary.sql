-- uses: rated_players
WITH landed AS (
  SELECT *, CAST(landed_at + INTERVAL 9 HOUR AS DATE) AS load_date FROM rated_players
), loads AS (
  SELECT snapshot_date, tier, load_date,
         CAST(row_number() OVER (PARTITION BY snapshot_date, tier ORDER BY load_date) AS INTEGER) AS revision,
         count(*) AS added_rows
  FROM landed GROUP BY snapshot_date, tier, load_date
)
SELECT l.*, count(*) AS numberOfPlayers, avg(league_points) AS averageLeaguePoints, avg(win_rate) AS averageWinRate
FROM loads l JOIN landed r ON r.snapshot_date = l.snapshot_date AND r.tier = l.tier AND r.load_date <= l.load_date
GROUP BY ALL
