-- uses: balance_csv, result_csv
SELECT year_code, code, count(*) AS book_count, sum(value_cents)::BIGINT AS total_cents, min(value_cents) AS min_cents,
       list(value_cents ORDER BY value_cents)[(count(*) + 1) // 2] AS median_cents, max(value_cents) AS max_cents
FROM (FROM balance_csv UNION ALL FROM result_csv)
GROUP BY year_code, code
