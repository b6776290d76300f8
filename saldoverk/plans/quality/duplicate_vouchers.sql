-- uses: posted_entries
SELECT book_id, tx_guid, min(tx_guid) OVER alike AS first_tx_guid, count(*) OVER alike AS group_size, post_date,
       debit_cents
FROM posted_entries
WINDOW alike AS (PARTITION BY book_id, post_date, label, pairs)
QUALIFY group_size > 1
