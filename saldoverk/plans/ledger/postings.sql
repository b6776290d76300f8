-- uses: dated_transactions, valued_splits, coded_accounts
SELECT *
FROM valued_splits
JOIN dated_transactions USING (book_id, tx_guid)
JOIN coded_accounts USING (book_id, account_guid)
WHERE code IS NOT NULL AND post_date IS NOT NULL AND value IS NOT NULL
