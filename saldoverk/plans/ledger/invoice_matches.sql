-- uses: dated_transactions, valued_splits
SELECT *, match_rule < 4 AND row_number() OVER by_preference = 1 AS is_best
FROM (
    SELECT book_id, split_guid, i.guid AS invoice_guid, tx_guid,
           CASE WHEN post_txn = tx_guid THEN 1 WHEN post_lot = lot_guid THEN 2 WHEN id <> '' THEN 3 ELSE 4 END
               AS match_rule
    FROM valued_splits
    JOIN dated_transactions USING (book_id, tx_guid)
    JOIN book_invoices i USING (book_id)
    WHERE post_txn = tx_guid OR post_lot = lot_guid OR id = num
)
WINDOW by_preference AS (PARTITION BY book_id, split_guid ORDER BY match_rule, invoice_guid)
