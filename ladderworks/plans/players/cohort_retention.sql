-- uses: listings, ladder_days
WITH members AS (
  SELECT ladder_id, puuid, min(snapshot_date) AS cohort_date FROM listings GROUP BY ladder_id, puuid
  QUALIFY cohort_date > min(cohort_date) OVER (PARTITION BY ladder_id)
)
SELECT cohort_date, CAST(d.snapshot_date - cohort_date AS INTEGER) AS days_since, count(*) AS observed,
       count(l.puuid) AS retained, count(l.puuid) / count(*) AS retention
FROM members m
JOIN ladder_days d ON d.ladder_id = m.ladder_id AND d.snapshot_date >= cohort_date
LEFT JOIN listings l ON l.ladder_id = m.ladder_id AND l.puuid = m.puuid AND l.snapshot_date = d.snapshot_date
GROUP BY cohort_date, days_since
