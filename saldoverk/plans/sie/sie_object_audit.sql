-- uses: clean_ledger, dimension_objects
WITH uses AS (
    SELECT book_id, dim, object_id, count(*) AS use_count
    FROM (
        SELECT book_id, unnest([8, 9, 10]) AS dim, unnest([customer_id, vendor_id, invoice_id]) AS object_id
        FROM clean_ledger
        WHERE current_year
    )
    WHERE object_id <> ''
    GROUP BY ALL
)
SELECT book_id, dim, object_id, if(count(seq) = 0, 'undeclared', 'repeated') AS problem, use_count,
       count(seq) AS declared_count
FROM uses LEFT JOIN dimension_objects USING (book_id, dim, object_id)
GROUP BY book_id, dim, object_id, use_count
HAVING count(seq) <> 1
