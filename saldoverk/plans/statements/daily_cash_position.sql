-- uses: reported_postings, current_days
WITH changes AS (
    SELECT book_id, tx_guid, post_date, sum(value) AS change
    FROM reported_postings WHERE code BETWEEN 1900 AND 1999 GROUP BY ALL
), days AS (
    SELECT book_id, day,
           round_even(sum(if(post_date = day AND change > 0, change, 0)) / 10000, 0)::BIGINT AS inflow_cents,
           round_even(sum(if(post_date = day AND change < 0, change, 0)) / 10000, 0)::BIGINT AS outflow_cents,
           round_even(sum(if(post_date <= day, change, 0)) / 10000, 0)::BIGINT AS balance_cents
    FROM current_days JOIN changes USING (book_id)
    GROUP BY book_id, day
)
SELECT *, min(balance_cents) OVER (PARTITION BY book_id ORDER BY day ROWS 29 PRECEDING) AS low_30_cents FROM days
