-- uses: reported_postings
SELECT book_id, code,
       round_even(sum(if(code < 3000 AND NOT current_year, value, 0)) / 10000, 0)::BIGINT AS opening_cents,
       count(*) FILTER (current_year) AS trans_count,
       sum(if(current_year, round_even(value / 10000, 0)::BIGINT, 0))::BIGINT AS trans_cents,
       round_even(sum(if(code < 3000 OR current_year, value, 0)) / 10000, 0)::BIGINT AS stated_cents,
       stated_cents - opening_cents - trans_cents AS difference_cents
FROM reported_postings JOIN book_headers USING (book_id)
GROUP BY book_id, code
