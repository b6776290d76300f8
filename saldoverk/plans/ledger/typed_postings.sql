-- uses: postings
SELECT book_id, split_guid, tx_guid, account_guid, lot_guid, post_date, enter_date, description, memo, name,
       account_type, code, round_even(value / 10000, 0)::BIGINT AS value_cents
FROM postings
