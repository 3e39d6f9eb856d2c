-- Stored pages of the accounts listed in ad_accounts, unchanged.
SELECT * FROM api_pages WHERE account_id IN (SELECT id FROM ad_accounts)
