-- uses: dated_transactions
SELECT book_id, tx_guid, raw_post_date, post_date FROM dated_transactions
