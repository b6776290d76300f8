-- uses: valued_splits
SELECT book_id, lot_guid,
       (SELECT min(guid) FROM book_invoices i WHERE i.book_id = s.book_id AND i.post_lot = s.lot_guid) AS invoice_guid,
       round_even(sum(value) / 10000, 0)::BIGINT AS open_cents, count(*) AS split_count
FROM valued_splits s
WHERE lot_guid IS NOT NULL AND value IS NOT NULL
GROUP BY book_id, lot_guid
HAVING open_cents <> 0
