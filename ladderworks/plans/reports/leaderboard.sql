-- uses: rated_players
SELECT ladder_id, snapshot_date,
       CAST(row_number() OVER (
         PARTITION BY ladder_id, snapshot_date
         ORDER BY league_points DESC NULLS LAST, summoner_name, tier, rank NULLS FIRST, wins NULLS FIRST, losses NULLS FIRST
       ) AS INTEGER) AS place,
       tier, summoner_name AS summonerName, league_points AS leaguePoints, rank, wins, losses, win_rate AS winRate
FROM rated_players
QUALIFY place <= 5
