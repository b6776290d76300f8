-- uses: period_postings
SELECT book_id, year_code, fiscal_year, code, if(code < 3000, 'balance', 'result') AS kind,
       sum(if(post_date < start_date, value, 0)) AS opening, sum(if(counts, value, 0)) AS value,
       count(*) FILTER (counts) AS posting_count
FROM period_postings
GROUP BY ALL
