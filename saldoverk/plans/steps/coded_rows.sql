-- uses: dated_transactions, valued_splits, coded_accounts
SELECT book_id, split_guid, post_date, code, round_even(value / 10000, 0)::BIGINT AS value_cents
FROM valued_splits
JOIN dated_transactions USING (book_id, tx_guid)
JOIN coded_accounts USING (book_id, account_guid)
WHERE code IS NOT NULL
