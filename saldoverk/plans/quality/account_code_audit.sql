-- uses: accounts_in_use
SELECT book_id, account_guid, issue, raw_code, code, split_count
FROM (
    SELECT *, unnest(if(code IS NULL, ['no_code'], [
        if(raw_code <> code::TEXT, 'altered_code', NULL),
        if(count(*) OVER (PARTITION BY book_id, code) > 1, 'shared_code', NULL),
        if(account_type IN ('INCOME', 'EXPENSE') AND code < 3000, 'type_conflict', NULL),
        if(account_type NOT IN ('INCOME', 'EXPENSE') AND code >= 3000, 'type_conflict', NULL)
    ])) AS issue
    FROM accounts_in_use
)
WHERE issue IS NOT NULL
