-- uses: ledgers
-- The dimension objects once for each way of matching invoices.
WITH used AS (
    SELECT DISTINCT mode, book_id, invoice_id, customer_id, vendor_id FROM ledgers WHERE current_year
), parts AS (
    SELECT DISTINCT mode, book_id, 1 AS part, 8 AS dim, customer_id AS object_id, 'Kund: ' || customer_name AS label
    FROM ledgers
    WHERE current_year
    UNION ALL
    SELECT DISTINCT mode, book_id, 2, 9, vendor_id, 'Leverantör: ' || vendor_name FROM ledgers WHERE current_year
    UNION ALL
    SELECT mode, book_id, 3, 10, invoice_id, 'Kundfaktura: #' || invoice_id FROM used WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT mode, book_id, 4, 10, invoice_id, 'Leverantörsfaktura: #' || invoice_id FROM used WHERE vendor_id IS NOT NULL
)
SELECT mode, book_id, row_number() OVER (PARTITION BY mode, book_id ORDER BY part, object_id, label) AS seq,
       dim, object_id, label,
       printf('#OBJEKT %d "%s" "%s"', dim, replace(object_id, '"', '\"'), replace(label, '"', '\"')) AS line
FROM parts
WHERE object_id IS NOT NULL AND label IS NOT NULL
