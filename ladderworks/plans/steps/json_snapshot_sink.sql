-- uses: daily_snapshots
SELECT * FROM daily_snapshots
