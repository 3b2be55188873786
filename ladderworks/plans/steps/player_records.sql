-- uses: daily_snapshots
SELECT * EXCLUDE (snapshot_pos) FROM daily_snapshots
