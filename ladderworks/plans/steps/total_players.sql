SELECT count(*) AS totalPlayers FROM player_snapshots
