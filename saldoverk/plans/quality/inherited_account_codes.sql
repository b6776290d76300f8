-- uses: accounts_in_use, account_ancestors, coded_accounts
WITH nearest AS (
    SELECT w.book_id, w.account_guid, w.ancestor AS source_guid, a.code, w.distance
    FROM account_ancestors w JOIN coded_accounts a ON a.book_id = w.book_id AND a.account_guid = w.ancestor
    WHERE a.code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY w.book_id, w.account_guid ORDER BY w.distance) = 1
)
SELECT book_id, account_guid, split_count, source_guid, nearest.code, distance
FROM accounts_in_use used LEFT JOIN nearest USING (book_id, account_guid)
WHERE used.code IS NULL
