SELECT i.book_id, i.guid AS invoice_guid, i.post_txn, i.post_lot, i.owner_guid,
       CASE WHEN c.guid IS NOT NULL THEN 'customer' WHEN v.guid IS NOT NULL THEN 'vendor' ELSE 'other' END AS side,
       replace(i.id, chr(10), '') AS invoice_id,
       replace(c.id, chr(10), '') AS customer_id, replace(c.name, chr(10), '') AS customer_name,
       replace(v.id, chr(10), '') AS vendor_id, replace(v.name, chr(10), '') AS vendor_name
FROM book_invoices i
LEFT JOIN book_customers c ON c.book_id = i.book_id AND c.guid = i.owner_guid
LEFT JOIN book_vendors v ON v.book_id = i.book_id AND v.guid = i.owner_guid
