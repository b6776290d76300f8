-- uses: ledger_csv, balance_csv, result_csv, vat_months, sie_document, sie_document_cp437, current_years
WITH files AS (
    SELECT book_id, year_code, year(end_date)::INT AS fiscal_year,
           unnest(['balance', 'result'] || if(year_code = 0, ['ledger', 'vat', 'vat_total', 'sie', 'sie_cp437'], []))
               AS output
    FROM book_periods JOIN current_years USING (book_id) JOIN book_headers USING (book_id)
), written AS (
    SELECT book_id, 'ledger' AS output, 0 AS year_code FROM ledger_csv
    UNION ALL SELECT book_id, 'balance', year_code FROM balance_csv
    UNION ALL SELECT book_id, 'result', year_code FROM result_csv
    UNION ALL SELECT book_id, unnest(['vat', 'vat_total']), 0 FROM vat_months
    UNION ALL SELECT book_id, 'sie', 0 FROM sie_document
    UNION ALL SELECT book_id, 'sie_cp437', 0 FROM sie_document_cp437
)
SELECT book_id, output, year_code, fiscal_year, count(written.output) AS records
FROM files LEFT JOIN written USING (book_id, output, year_code)
GROUP BY book_id, output, year_code, fiscal_year
HAVING output <> 'sie_cp437' OR records > 0
