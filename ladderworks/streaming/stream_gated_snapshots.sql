-- uses: file_verdicts
SELECT ladder_id, count(*) AS files_seen, count(*) FILTER (passed) AS files_passed,
       arg_min(object_key, age) FILTER (passed) AS last_good_key,
       arg_min(len(elements), age) FILTER (passed) AS last_good_records,
       coalesce(min(age) FILTER (passed) - 1, count(*)) AS failures_since
FROM (
  SELECT *, first_failure IS NULL AS passed,
         row_number() OVER (PARTITION BY ladder_id ORDER BY written_at DESC, object_key DESC) AS age
  FROM file_verdicts
)
GROUP BY ladder_id
