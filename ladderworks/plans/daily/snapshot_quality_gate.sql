-- uses: file_verdicts
SELECT e.object_key, e.ladder_id, e.snapshot_date,
       f.object_key IS NOT NULL AND f.first_failure IS NULL AS passed,
       CASE WHEN f.object_key IS NULL THEN 'missing' ELSE f.first_failure END AS first_failure,
       f.size_bytes,
       CASE WHEN f.first_failure IS NULL THEN len(f.elements) END AS records
FROM expected_snapshots e LEFT JOIN file_verdicts f ON f.object_key = e.object_key
