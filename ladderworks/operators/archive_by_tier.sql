-- The figures of each tier over the whole archive.
-- uses: rated_players
SELECT tier, avg(win_rate) AS averageWinRate, avg(league_points) AS averageLeaguePoints, count(*) AS numberOfPlayers,
       CAST(sum(count(*)) OVER () AS BIGINT) AS totalPlayers, numberOfPlayers / totalPlayers * 100 AS percentage
FROM rated_players
GROUP BY tier
