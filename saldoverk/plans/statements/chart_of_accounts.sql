-- uses: reported_postings
SELECT book_id, code, coalesce(min(name), '') AS name, if(code < 3000, 'balance', 'result') AS kind,
       count(DISTINCT account_guid) AS account_count, row_number() OVER (PARTITION BY book_id ORDER BY code) AS seq
FROM reported_postings
GROUP BY book_id, code
