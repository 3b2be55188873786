SELECT CAST(collected_at + INTERVAL 9 HOUR AS DATE) AS collection_day,
       ladder_id, snapshot_date, tier, summoner_name, puuid, league_points, rank, wins, losses
FROM player_snapshots
QUALIFY collection_day = max(collection_day) OVER ()
