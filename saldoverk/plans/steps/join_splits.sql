-- uses: dated_transactions, valued_splits
SELECT book_id, tx_guid, split_guid, raw_post_date, account_guid, round_even(value / 10000, 0)::BIGINT AS value_cents
FROM dated_transactions LEFT JOIN valued_splits USING (book_id, tx_guid)
