WITH links AS (
    SELECT book_id, 'splits' AS table_name, guid,
           unnest(['tx_guid', 'account_guid']) AS column_name, unnest([tx_guid, account_guid]) AS target
    FROM book_splits
    UNION
    SELECT book_id, 'accounts', guid, 'parent_guid', parent_guid FROM book_accounts
    UNION
    SELECT book_id, 'invoices', guid, unnest(['post_txn', 'post_lot', 'owner_guid']),
           unnest([post_txn, post_lot, owner_guid])
    FROM book_invoices
), targets AS (
    SELECT book_id, unnest(['tx_guid', 'post_txn']) AS column_name, guid AS target FROM book_transactions
    UNION ALL SELECT book_id, unnest(['account_guid', 'parent_guid']), guid FROM book_accounts
    UNION ALL SELECT book_id, 'post_lot', lot_guid FROM book_splits
    UNION ALL SELECT book_id, 'owner_guid', guid FROM book_customers
    UNION ALL SELECT book_id, 'owner_guid', guid FROM book_vendors
)
SELECT * FROM links ANTI JOIN targets USING (book_id, column_name, target)
WHERE target IS NOT NULL OR table_name = 'splits'
