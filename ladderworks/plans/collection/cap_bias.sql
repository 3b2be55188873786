-- uses: ranked_entries
SELECT ladder_id, snapshot_date,
       count(*) FILTER (is_master) AS master_entries,
       avg(league_points) FILTER (is_master) AS full_points,
       avg(league_points) FILTER (is_master AND selected) AS capped_points,
       avg(win_rate) FILTER (is_master) AS full_win_rate,
       avg(win_rate) FILTER (is_master AND selected) AS capped_win_rate,
       count(*) FILTER (is_master) / count(*) * 100 AS full_percentage,
       100 / count(*) FILTER (selected) * 100 AS capped_percentage
FROM (SELECT *, league = 'master' AS is_master, wins / nullif(wins + losses, 0) AS win_rate FROM ranked_entries)
GROUP BY ladder_id, snapshot_date
HAVING master_entries > 100
