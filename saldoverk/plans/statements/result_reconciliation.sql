-- uses: period_postings, current_years
WITH entries AS (
    SELECT book_id, year_code, tx_guid, sum(if(counts, value, 0)) AS gap, sum(if(counts, 0, value)) AS unclosed,
           sum(value) AS balance
    FROM period_postings
    WHERE post_date <= end_date
    GROUP BY ALL
)
SELECT book_id, year_code,
       round_even(coalesce(sum(gap), 0) / 10000, 0)::BIGINT AS gap_cents,
       round_even(coalesce(sum(unclosed), 0) / 10000, 0)::BIGINT AS unclosed_cents,
       round_even(coalesce(sum(balance), 0) / 10000, 0)::BIGINT AS imbalance_cents,
       count(*) FILTER (abs(balance) > 1000) AS unbalanced_transactions,
       abs(coalesce(sum(gap), 0)) <= 1000 AS reconciled
FROM book_periods
JOIN current_years USING (book_id)
LEFT JOIN entries USING (book_id, year_code)
GROUP BY book_id, year_code
