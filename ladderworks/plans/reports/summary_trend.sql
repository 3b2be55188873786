WITH daily AS (
  SELECT ladder_id, tier, snapshot_date, count(*) AS players, avg(league_points) AS points
  FROM player_snapshots GROUP BY ladder_id, tier, snapshot_date
)
SELECT d.ladder_id, d.tier, d.snapshot_date, d.players AS numberOfPlayers, d.points AS averageLeaguePoints,
       avg(e.points) FILTER (d.snapshot_date - e.snapshot_date < 7) AS points_7d,
       count(e.points) FILTER (d.snapshot_date - e.snapshot_date < 7) AS days_in_window,
       max(e.points) FILTER (d.snapshot_date - e.snapshot_date = 7) AS points_week_ago
FROM daily d JOIN daily e ON e.ladder_id = d.ladder_id AND e.tier = d.tier AND e.snapshot_date <= d.snapshot_date
GROUP BY d.ladder_id, d.tier, d.snapshot_date, d.players, d.points
