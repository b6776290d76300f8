-- uses: coded_accounts, valued_splits
SELECT book_id, account_guid, account_type, raw_code, code, count(*) AS split_count
FROM coded_accounts JOIN valued_splits USING (book_id, account_guid)
GROUP BY ALL
