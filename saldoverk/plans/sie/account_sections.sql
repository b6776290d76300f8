-- uses: chart_of_accounts, ledgers
-- The four account sections once for each way of matching invoices.
WITH sums AS (
    SELECT mode, book_id, year_code, code,
           sum(if(post_date < start_date, value, 0)) AS opening, sum(if(post_date <= end_date, value, 0)) AS closing,
           sum(if(post_date BETWEEN start_date AND end_date, value, 0)) AS result
    FROM ledgers JOIN book_periods USING (book_id)
    GROUP BY ALL
), amounts AS (
    SELECT mode, book_id, year_code, code, 3 AS section, '#IB' AS tag, opening AS value FROM sums WHERE code < 3000
    UNION ALL
    SELECT mode, book_id, year_code, code, 4, '#UB', closing FROM sums WHERE code < 3000
    UNION ALL
    SELECT mode, book_id, year_code, code, 5, '#RES', result FROM sums WHERE code >= 3000
)
SELECT unnest(['best', 'all']) AS mode, book_id, 2 AS section, seq,
       printf('#KONTO %d "%s"', code, replace(name, '"', '\"')) AS line
FROM chart_of_accounts
UNION ALL
SELECT mode, book_id, section, row_number() OVER (PARTITION BY mode, book_id, section ORDER BY year_code DESC, code),
       concat_ws(' ', tag, year_code, code, round_even(value / 10000, 0)::BIGINT * 0.01)
FROM amounts
