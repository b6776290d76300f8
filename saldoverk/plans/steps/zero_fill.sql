-- uses: period_postings
SELECT book_id, year_code, code,
       round_even(sum(if(post_date BETWEEN start_date AND end_date, value, 0)) / 10000, 0)::BIGINT AS value_cents
FROM period_postings
GROUP BY book_id, year_code, code
