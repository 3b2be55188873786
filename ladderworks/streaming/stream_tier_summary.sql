SELECT snapshot_date, upper(league) AS tier, avg(wins / nullif(wins + losses, 0)) AS averageWinRate,
       avg(coalesce(league_points, 0)) AS averageLeaguePoints, count(*) AS numberOfPlayers
FROM (SELECT DISTINCT * FROM ladder_entries WHERE puuid <> '')
GROUP BY snapshot_date, tier
