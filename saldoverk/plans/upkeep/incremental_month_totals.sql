-- uses: postings
SELECT book_id, code, last_day(post_date) AS month,
       round_even(sum(greatest(value, 0)) / 10000, 0)::BIGINT AS debit_cents,
       round_even(sum(least(value, 0)) / 10000, 0)::BIGINT AS credit_cents,
       count(*) AS posting_count, count(DISTINCT coalesce(year(entered_on), -1)) AS load_count
FROM postings
GROUP BY book_id, code, month
