-- Every account with itself, at distance 0, and with each account above it.
WITH RECURSIVE walk AS (
    SELECT book_id, guid AS account_guid, guid AS ancestor, parent_guid, [guid] AS seen FROM book_accounts
    UNION ALL
    SELECT w.book_id, w.account_guid, a.guid, a.parent_guid, list_append(w.seen, a.guid)
    FROM walk w JOIN book_accounts a ON a.book_id = w.book_id AND a.guid = w.parent_guid
    WHERE NOT list_contains(w.seen, a.guid)
)
SELECT book_id, account_guid, ancestor, (len(seen) - 1)::INT AS distance FROM walk
