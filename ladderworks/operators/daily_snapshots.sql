-- Each ladder and day's snapshot, from the entries under the cap and the stored names.
-- uses: ranked_entries, named_accounts
SELECT ladder_id, snapshot_date,
       row_number() OVER (PARTITION BY ladder_id, snapshot_date ORDER BY league, sort_pos) AS snapshot_pos,
       upper(league) AS tier, summonerName, puuid, league_points AS leaguePoints, rank, wins, losses
FROM ranked_entries JOIN named_accounts USING (puuid)
WHERE selected AND puuid <> '' AND league IN ('challenger', 'grandmaster', 'master')
