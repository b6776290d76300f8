-- uses: used_invoices
SELECT book_id, invoice_id, 'customer' AS side, customer_id AS party_id FROM used_invoices WHERE is_customer_invoice
UNION ALL
SELECT book_id, invoice_id, 'vendor', vendor_id FROM used_invoices WHERE is_vendor_bill
