-- uses: clean_ledger
SELECT book_id, invoice_id, customer_id, vendor_id, customer_id IS NOT NULL AS is_customer_invoice,
       vendor_id IS NOT NULL AS is_vendor_bill, count(*) AS posting_count
FROM clean_ledger
WHERE current_year AND invoice_id IS NOT NULL
GROUP BY ALL
