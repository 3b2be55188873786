SELECT ladder_id, snapshot_date,
       CAST(json_object('tier', tier, 'summonerName', summoner_name, 'puuid', puuid, 'leaguePoints', league_points,
                        'rank', rank, 'wins', wins, 'losses', losses) AS VARCHAR) AS record
FROM player_snapshots
