-- Staged accounts, each replaced by its last accepted line if it has one, and the new ones.
-- uses: accepted_accounts
SELECT * FROM stg_accounts ANTI JOIN accepted_accounts USING (account_id)
UNION ALL
SELECT * EXCLUDE (delivery_no) FROM accepted_accounts
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY account_id)
