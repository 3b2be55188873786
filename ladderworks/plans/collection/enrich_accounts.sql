-- uses: named_accounts
SELECT DISTINCT ladder_id, snapshot_date, league, entry_pos, upper(league) AS tier, summonerName, puuid,
       coalesce(league_points, 0) AS leaguePoints, rank, wins, losses
FROM ladder_entries JOIN named_accounts USING (puuid)
WHERE puuid <> ''
