-- uses: chart_of_accounts, account_figures
SELECT book_id, report, year_code,
       row_number() OVER (PARTITION BY book_id, report, year_code ORDER BY code)::INT AS seq,
       code, name, value_cents
FROM (
    SELECT book_id, 'chart' AS report, 0 AS year_code, code, name, NULL AS value_cents FROM chart_of_accounts
    UNION ALL
    SELECT book_id, kind, year_code, code, NULL, round_even(value / 10000, 0)::BIGINT
    FROM account_figures
    WHERE posting_count > 0
)
QUALIFY seq <= 100
