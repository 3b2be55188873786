-- uses: file_records
SELECT * FROM file_records
