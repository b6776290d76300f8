-- uses: dated_transactions, valued_splits
SELECT t.book_id, t.tx_guid, s.split_guid, i.guid AS invoice_guid, replace(i.id, chr(10), '') AS invoice_id
FROM dated_transactions t
LEFT JOIN valued_splits s ON s.book_id = t.book_id AND s.tx_guid = t.tx_guid
LEFT JOIN book_invoices i ON i.book_id = t.book_id
    AND (i.post_txn = t.tx_guid OR i.post_lot = s.lot_guid OR i.id = nullif(t.num, ''))
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.book_id, t.tx_guid, s.split_guid
    ORDER BY CASE WHEN i.post_txn = t.tx_guid THEN 1 WHEN i.post_lot = s.lot_guid THEN 2 ELSE 3 END, i.guid
)
