-- uses: typed_postings, invoice_matches, invoice_settlement
WITH unapplied AS (
    SELECT book_id, split_guid, if(code = 1510, 'customer', 'vendor') AS side, post_date, value_cents
    FROM typed_postings ANTI JOIN (FROM invoice_matches WHERE is_best) USING (book_id, split_guid)
    WHERE code IN (1510, 2440)
)
SELECT p.*, count(invoice_guid) AS candidate_count,
       first(invoice_guid ORDER BY invoice_date DESC, invoice_guid) AS invoice_guid
FROM unapplied p
LEFT JOIN invoice_settlement i
       ON i.book_id = p.book_id AND i.side = p.side AND open_cents = -value_cents AND open_cents <> 0
           AND invoice_date <= post_date
GROUP BY ALL
