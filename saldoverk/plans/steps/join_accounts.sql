-- uses: join_splits, coded_accounts
SELECT book_id, tx_guid, split_guid, name, account_type, raw_code
FROM join_splits LEFT JOIN coded_accounts USING (book_id, account_guid)
