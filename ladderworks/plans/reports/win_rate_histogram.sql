SELECT snapshot_date, tier, band, count(*) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, tier) * 100 AS percentage
FROM (
  SELECT *, CASE WHEN wins >= 0 AND losses >= 0 AND wins + losses > 0
                 THEN CAST(least(49, 50 * wins // (wins + losses)) AS INTEGER) END AS band
  FROM player_snapshots
)
GROUP BY snapshot_date, tier, band
