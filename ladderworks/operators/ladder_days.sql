-- The days on which each ladder has players, numbered, with their neighbours.
SELECT *, row_number() OVER days AS day_no, lag(snapshot_date) OVER days AS day_before,
       lead(snapshot_date) OVER days AS day_after
FROM (SELECT DISTINCT ladder_id, snapshot_date FROM ladder_entries WHERE puuid <> '')
WINDOW days AS (PARTITION BY ladder_id ORDER BY snapshot_date)
