SELECT ladder_id, snapshot_date, tier, summoner_name AS summonerName, league_points AS leaguePoints, rank, wins, losses
FROM player_snapshots
