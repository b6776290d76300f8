WITH owners AS (
    SELECT book_id, guid AS owner_guid, 'customer' AS side FROM book_customers
    UNION ALL
    SELECT book_id, guid, 'vendor' FROM book_vendors
)
SELECT s.book_id, a.account_type,
       count(DISTINCT s.guid) AS split_count,
       count(DISTINCT s.tx_guid) AS transaction_count,
       count(DISTINCT s.guid) FILTER (i.guid IS NOT NULL) AS invoiced_splits,
       count(DISTINCT s.guid) FILTER (o.side = 'customer') AS customer_splits,
       count(DISTINCT s.guid) FILTER (o.side = 'vendor') AS vendor_splits
FROM book_splits s
JOIN book_transactions t ON t.book_id = s.book_id AND t.guid = s.tx_guid
LEFT JOIN book_accounts a ON a.book_id = s.book_id AND a.guid = s.account_guid
LEFT JOIN book_invoices i ON i.book_id = s.book_id AND i.post_lot = s.lot_guid
LEFT JOIN owners o ON o.book_id = i.book_id AND o.owner_guid = i.owner_guid
GROUP BY ALL
