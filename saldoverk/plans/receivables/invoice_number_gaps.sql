-- uses: owned_invoices
WITH numbers AS (
    SELECT book_id, try_cast(trim(invoice_id, ' ') AS BIGINT) AS number, count(*) AS invoices
    FROM owned_invoices
    WHERE side = 'customer' AND regexp_full_match(trim(invoice_id, ' '), '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT book_id, number + 1 AS first_no, 'gap' AS kind,
       lead(number) OVER (PARTITION BY book_id ORDER BY number) - 1 AS last_no,
       last_no - first_no + 1 AS occurrences
FROM numbers
QUALIFY occurrences > 0
UNION ALL
SELECT book_id, number, 'repeat', number, invoices FROM numbers WHERE invoices > 1
