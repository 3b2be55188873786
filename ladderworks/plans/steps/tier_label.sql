SELECT league, upper(league) AS tier, count(DISTINCT response_id) AS responses FROM league_responses GROUP BY league
