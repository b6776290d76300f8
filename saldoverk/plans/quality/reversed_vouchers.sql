-- uses: posted_entries
SELECT b.book_id, b.tx_guid, a.tx_guid AS original_tx_guid, (b.post_date - a.post_date)::INT AS days_between,
       b.debit_cents
FROM posted_entries b JOIN posted_entries a ON a.book_id = b.book_id AND a.negated_pairs = b.pairs
WHERE b.pairs <> b.negated_pairs AND (a.post_date, a.tx_guid) < (b.post_date, b.tx_guid) AND days_between <= 60
QUALIFY row_number() OVER (PARTITION BY b.book_id, b.tx_guid ORDER BY a.post_date DESC, a.tx_guid DESC) = 1
