-- uses: postings
SELECT book_id, code, last_day(post_date) AS month,
       round_even(sum(greatest(value, 0)) / 10000, 0)::BIGINT AS debit_cents,
       round_even(sum(least(value, 0)) / 10000, 0)::BIGINT AS credit_cents,
       round_even(sum(value) / 10000, 0)::BIGINT AS net_cents
FROM postings
WHERE code IN (1650, 2611, 2612, 2614, 2641, 2645, 2650)
GROUP BY book_id, code, month
