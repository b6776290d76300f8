-- uses: match_invoices, owned_invoices
SELECT book_id, tx_guid, split_guid, invoice_guid, vendor_id, vendor_name
FROM match_invoices LEFT JOIN owned_invoices USING (book_id, invoice_guid)
