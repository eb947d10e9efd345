-- The postings whose closing balance is missing or wrong.
-- uses: postings
SELECT transaction_id, account_id, balance_after,
  (balance_before + if(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI', 'PEMBAYARAN'), -amount, amount)
  )::DECIMAL(16, 2) AS expected_balance,
  (balance_after - expected_balance)::DECIMAL(17, 2) AS difference
FROM postings
WHERE expected_balance IS NOT NULL AND balance_after IS DISTINCT FROM expected_balance
