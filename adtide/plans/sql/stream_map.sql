-- Accounts not closed, renamed, without address, tax id masked, with the name length.
SELECT id, business_id, created_at, updated_at, country_code, industry, website, legal_entity_name,
       status, status_reason, name AS account_name, ad_account_role,
       CASE WHEN tax_id IS NULL THEN NULL ELSE sha256(tax_id) END AS tax_id, currency_code, _fetched_at,
       CAST(length(name) AS INTEGER) AS name_length
FROM ad_accounts WHERE status IS NULL OR status <> 'CLOSED'
