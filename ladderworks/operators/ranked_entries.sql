-- Each entry once, with its place by points, the size of its league, and whether the cap keeps it.
SELECT *, league <> 'master' OR place <= 100 AS selected,
       CASE WHEN league = 'master' AND league_size > 100 THEN place ELSE entry_pos END AS sort_pos
FROM (
  SELECT * REPLACE (coalesce(league_points, 0) AS league_points),
         row_number() OVER (PARTITION BY ladder_id, snapshot_date, league
                            ORDER BY coalesce(league_points, 0) DESC, entry_pos) AS place,
         count(*) OVER (PARTITION BY ladder_id, snapshot_date, league) AS league_size
  FROM (SELECT DISTINCT * FROM ladder_entries)
)
