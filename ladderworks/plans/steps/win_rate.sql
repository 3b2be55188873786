-- uses: rated_players
SELECT ladder_id, snapshot_date, puuid, wins, losses, win_rate AS winRate FROM rated_players
