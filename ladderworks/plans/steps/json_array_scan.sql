-- uses: file_records
SELECT * EXCLUDE (ladder_id, snapshot_date) FROM file_records
