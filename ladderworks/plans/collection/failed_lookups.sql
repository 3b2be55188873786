-- uses: ranked_entries
SELECT ladder_id, snapshot_date, league, entry_pos, e.puuid, status,
       CASE WHEN a.puuid IS NULL THEN 'never_fetched' WHEN status IS NULL THEN 'no_answer' ELSE 'http_error' END AS reason
FROM ranked_entries e LEFT JOIN accounts a ON a.puuid = e.puuid
WHERE selected AND e.puuid <> '' AND status IS DISTINCT FROM 200
