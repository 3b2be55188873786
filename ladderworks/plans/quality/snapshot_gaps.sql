WITH calendar AS (
  SELECT ladder_id, CAST(unnest(generate_series(first_day, newest, INTERVAL 1 DAY)) AS DATE) AS snapshot_date
  FROM (SELECT ladder_id, min(snapshot_date) AS first_day, max(max(snapshot_date)) OVER () AS newest
        FROM player_snapshots GROUP BY ladder_id)
), days AS (
  SELECT ladder_id, snapshot_date, count(tier) = 0 AS missed_day,
         concat(CASE WHEN count(*) FILTER (tier = 'CHALLENGER') = 0 THEN ['CHALLENGER'] ELSE [] END,
                CASE WHEN count(*) FILTER (tier = 'GRANDMASTER') = 0 THEN ['GRANDMASTER'] ELSE [] END,
                CASE WHEN count(*) FILTER (tier = 'MASTER') = 0 THEN ['MASTER'] ELSE [] END) AS missing_tiers
  FROM calendar LEFT JOIN player_snapshots USING (ladder_id, snapshot_date)
  GROUP BY ladder_id, snapshot_date
)
SELECT ladder_id, snapshot_date, missing_tiers, missed_day,
       (SELECT max(e.snapshot_date) FROM days e
        WHERE e.ladder_id = d.ladder_id AND e.snapshot_date < d.snapshot_date AND len(e.missing_tiers) = 0)
         AS last_complete_date
FROM days d
WHERE len(missing_tiers) > 0
