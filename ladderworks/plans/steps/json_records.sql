-- uses: daily_snapshots
SELECT ladder_id, snapshot_date,
       CAST(to_json(struct_pack(tier, summonerName, puuid, leaguePoints, rank, wins, losses)) AS VARCHAR) AS record
FROM daily_snapshots
