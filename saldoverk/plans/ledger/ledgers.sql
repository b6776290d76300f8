-- uses: reported_postings, invoice_matches, owned_invoices
-- The ledger once for each way of matching invoices.
SELECT * FROM (
    SELECT 'best' AS mode, p.*, invoice_guid
    FROM reported_postings p LEFT JOIN (FROM invoice_matches WHERE is_best) USING (book_id, split_guid)
    UNION ALL
    SELECT 'all', p.*, invoice_guid FROM reported_postings p LEFT JOIN invoice_matches USING (book_id, split_guid)
)
LEFT JOIN owned_invoices USING (book_id, invoice_guid)
