-- uses: rated_players
SELECT ladder_id, snapshot_date, rank, avg(win_rate) AS averageWinRate, avg(league_points) AS averageLeaguePoints,
       count(*) AS numberOfPlayers
FROM rated_players
GROUP BY ladder_id, snapshot_date, rank
