-- uses: file_verdicts
SELECT object_key, document IS NOT NULL AS passed FROM file_verdicts
