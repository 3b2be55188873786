-- uses: named_accounts
SELECT * FROM named_accounts
