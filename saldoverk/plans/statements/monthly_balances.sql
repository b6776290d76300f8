-- uses: reported_postings, current_months
SELECT book_id, code, month,
       round_even(sum(if(current_year AND last_day(post_date) = month, value, 0)) / 10000, 0)::BIGINT AS movement_cents,
       round_even(sum(if(post_date <= month AND (code < 3000 OR current_year), value, 0)) / 10000, 0)::BIGINT
           AS balance_cents
FROM reported_postings JOIN current_months USING (book_id)
GROUP BY book_id, code, month
