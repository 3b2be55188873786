-- uses: file_verdicts
SELECT object_key, first_failure IS NULL AS passed, first_failure, CASE WHEN passed THEN len(elements) END AS records
FROM file_verdicts
