-- uses: match_invoices, owned_invoices
SELECT book_id, tx_guid, split_guid, invoice_guid, customer_id, customer_name
FROM match_invoices LEFT JOIN owned_invoices USING (book_id, invoice_guid)
