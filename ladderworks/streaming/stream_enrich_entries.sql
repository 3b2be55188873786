-- uses: league_entries, decoded_lookups
SELECT response_id, entry_pos, lookup_id, run_id, upper(league) AS tier, puuid, summoner_name AS summonerName, leaguePoints
FROM league_entries e JOIN decoded_lookups l USING (run_id, puuid)
WHERE puuid <> '' AND summoner_name IS NOT NULL
  AND l.fetched_at BETWEEN e.fetched_at AND e.fetched_at + INTERVAL 3 HOUR
