-- uses: listings
SELECT ladder_id, puuid, league, league_points, wins, losses,
       min(snapshot_date) OVER (PARTITION BY ladder_id, puuid) AS first_seen, snapshot_date AS last_seen,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY ladder_id) AS on_ladder
FROM listings
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY ladder_id, puuid)
