SELECT ladder_id, snapshot_date, count(*) AS records, count(DISTINCT puuid) AS distinct_players,
       count(DISTINCT (tier, summoner_name, puuid, league_points, rank, wins, losses)) AS distinct_records,
       count(*) FILTER (league_points IS NULL) AS null_points,
       count(*) FILTER (coalesce(rank, '') = '') AS missing_rank,
       count(*) FILTER (wins IS NULL OR losses IS NULL) AS null_games,
       count(*) FILTER (wins = 0 AND losses = 0) AS zero_games,
       count(*) FILTER (league_points < 0 OR wins < 0 OR losses < 0) AS negative_values,
       min(league_points) AS min_points, max(league_points) AS max_points
FROM player_snapshots
GROUP BY ladder_id, snapshot_date
