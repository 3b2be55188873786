-- uses: rated_players
SELECT snapshot_date, CAST(3 - grouping(realm) - grouping(queue_type) - grouping(tier) AS INTEGER) AS level,
       realm, queue_type, tier, count(*) AS numberOfPlayers, count(DISTINCT puuid) AS distinct_players,
       avg(league_points) AS averageLeaguePoints, avg(win_rate) AS averageWinRate
FROM rated_players LEFT JOIN ladders USING (ladder_id)
GROUP BY snapshot_date, ROLLUP (realm, queue_type, tier)
