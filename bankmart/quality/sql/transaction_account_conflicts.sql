-- The postings that contradict their account.
-- uses: postings, load_dim_accounts
SELECT * FROM (
  SELECT transaction_id, unnest([
    if(t.customer_id <> a.customer_id, 'other_customer', NULL), if(t.branch_id <> a.branch_id, 'other_branch', NULL),
    if(transaction_date < open_date, 'before_opening', NULL), if(transaction_date > close_date, 'after_closing', NULL)
  ]) AS rule, account_id
  FROM postings t JOIN load_dim_accounts a USING (account_id)
) WHERE rule IS NOT NULL
