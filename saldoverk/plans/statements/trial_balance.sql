-- uses: reported_postings
SELECT book_id, code, coalesce(min(name), '') AS name,
       round_even(sum(if(code < 3000 AND NOT current_year, value, 0)) / 10000, 0)::BIGINT AS opening_cents,
       round_even(sum(if(current_year AND value > 0, value, 0)) / 10000, 0)::BIGINT AS debit_cents,
       round_even(sum(if(current_year AND value < 0, value, 0)) / 10000, 0)::BIGINT AS credit_cents,
       round_even(sum(if(code < 3000 OR current_year, value, 0)) / 10000, 0)::BIGINT AS closing_cents,
       count(*) FILTER (current_year) AS posting_count
FROM reported_postings
GROUP BY book_id, code
