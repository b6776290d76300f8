-- uses: dated_transactions
SELECT book_id, tx_guid, post_date, last_day(post_date) AS month FROM dated_transactions
