WITH scored AS (
  SELECT DISTINCT * FROM ladder_entries WHERE league_points IS NOT NULL
), cutoffs AS (
  SELECT ladder_id, snapshot_date, league, count(*) AS entries, min(league_points) AS cutoff,
         CASE league WHEN 'challenger' THEN 'grandmaster' ELSE 'master' END AS league_below
  FROM scored WHERE league IN ('challenger', 'grandmaster')
  GROUP BY ladder_id, snapshot_date, league
)
SELECT c.ladder_id, c.snapshot_date, c.league, c.entries, c.cutoff, c.cutoff - p.cutoff AS cutoff_change,
       (SELECT count(*) FROM scored s
        WHERE s.ladder_id = c.ladder_id AND s.snapshot_date = c.snapshot_date AND s.league = c.league_below
          AND s.league_points > c.cutoff) AS contenders
FROM cutoffs c
LEFT JOIN cutoffs p ON p.ladder_id = c.ladder_id AND p.league = c.league AND p.snapshot_date = c.snapshot_date - 1
