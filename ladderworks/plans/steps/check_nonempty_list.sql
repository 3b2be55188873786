-- uses: file_verdicts
SELECT object_key, len(elements) AS records, coalesce(len(elements), 0) > 0 AS passed FROM file_verdicts
