SELECT *, numberOfPlayers / totalPlayers * 100 AS percentage
FROM (SELECT snapshot_date, tier, count(*) AS numberOfPlayers FROM player_snapshots GROUP BY snapshot_date, tier)
JOIN (SELECT snapshot_date, count(*) AS totalPlayers FROM player_snapshots GROUP BY snapshot_date) USING (snapshot_date)
