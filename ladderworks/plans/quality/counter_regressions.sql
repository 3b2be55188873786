WITH counted AS (
  SELECT * FROM ladder_entries WHERE puuid <> '' AND wins IS NOT NULL AND losses IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ladder_id, puuid, snapshot_date ORDER BY league, entry_pos) = 1
)
SELECT c.ladder_id, c.puuid, c.snapshot_date, p.snapshot_date AS previous_date, c.wins, p.wins AS previous_wins,
       c.losses, p.losses AS previous_losses,
       CASE WHEN c.wins >= p.wins THEN 'losses' WHEN c.losses >= p.losses THEN 'wins' ELSE 'both' END AS kind
FROM counted c ASOF JOIN counted p ON p.ladder_id = c.ladder_id AND p.puuid = c.puuid AND c.snapshot_date > p.snapshot_date
WHERE c.wins < p.wins OR c.losses < p.losses
