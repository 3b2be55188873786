-- uses: rated_players
SELECT snapshot_date, tier, avg(win_rate) AS averageWinRate, avg(league_points) AS averageLeaguePoints,
       count(*) AS numberOfPlayers, CAST(sum(count(*)) OVER (PARTITION BY snapshot_date) AS BIGINT) AS totalPlayers,
       numberOfPlayers / totalPlayers * 100 AS percentage
FROM rated_players
GROUP BY snapshot_date, tier
ORDER BY snapshot_date DESC, tier
LIMIT 20
