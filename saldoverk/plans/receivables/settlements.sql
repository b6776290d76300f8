-- uses: postings, reported_postings, owned_invoices
-- Every posted invoice as it stands today, and as it stood at the year end.
WITH known AS (
    SELECT 'today' AS as_of, book_id, tx_guid, lot_guid, post_date, value FROM postings
    UNION ALL
    SELECT 'year end', book_id, tx_guid, lot_guid, post_date, value FROM reported_postings
)
SELECT as_of, i.book_id, invoice_guid, side, owner_guid,
       min(post_date) FILTER (tx_guid = post_txn) AS invoice_date,
       round_even(sum(value) FILTER (tx_guid = post_txn) / 10000, 0)::BIGINT AS billed_cents,
       round_even(sum(value) / 10000, 0)::BIGINT AS open_cents,
       count(*) FILTER (tx_guid <> post_txn) AS payment_count,
       CASE WHEN open_cents = 0 THEN 'settled' WHEN payment_count = 0 THEN 'unpaid' ELSE 'partial' END AS status,
       if(open_cents = 0, max(post_date) - invoice_date, NULL)::INT AS days_to_settle
FROM owned_invoices i JOIN known p ON p.book_id = i.book_id AND p.lot_guid = i.post_lot
GROUP BY as_of, i.book_id, invoice_guid, side, owner_guid
HAVING bool_or(tx_guid = post_txn)
