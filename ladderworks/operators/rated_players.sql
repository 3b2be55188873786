-- The archive with each row's win rate.
SELECT *, wins / nullif(wins + losses, 0) AS win_rate FROM player_snapshots
