-- Current ad sets whose budget currency is unknown for or differs from the account's.
WITH ad AS (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
aset AS (SELECT * FROM ad_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
camp AS (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1),
acct AS (SELECT * FROM ad_accounts QUALIFY row_number() OVER (PARTITION BY id ORDER BY _fetched_at DESC) = 1)
SELECT aset.id AS ad_set_id, aset._account_id AS account_id, aset.budget.currency AS budget_currency,
       acct.currency_code AS account_currency,
       CASE WHEN acct.currency_code IS NULL THEN 'unknown_account_currency' ELSE 'different' END AS problem
FROM aset LEFT JOIN acct ON aset._account_id = acct.id
WHERE aset.budget IS NOT NULL AND aset.budget.currency IS NOT NULL
  AND (acct.currency_code IS NULL
       OR upper(trim(aset.budget.currency)) <> upper(trim(acct.currency_code)))
