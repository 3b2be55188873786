-- uses: named_accounts
SELECT *, count(*) OVER (PARTITION BY name_key) AS group_size, count(*) OVER (PARTITION BY summonerName) AS exact_matches
FROM (SELECT *, replace(lower(nfc_normalize(summonerName)), ' ', '') AS name_key FROM named_accounts)
QUALIFY group_size > 1
