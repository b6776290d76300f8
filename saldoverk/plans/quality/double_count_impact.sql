-- uses: ledgers
WITH repeated AS (
    SELECT book_id, split_guid, code, value, count(*) AS times
    FROM ledgers
    WHERE mode = 'all' AND (code < 3000 OR current_year)
    GROUP BY ALL
)
SELECT book_id, code, count(*) FILTER (times > 1) AS repeated_splits, sum(times - 1)::BIGINT AS extra_rows,
       round_even(sum(value) / 10000, 0)::BIGINT AS single_cents,
       round_even(sum(value * times) / 10000, 0)::BIGINT AS repeated_cents,
       repeated_cents - single_cents AS error_cents
FROM repeated
GROUP BY book_id, code
HAVING max(times) > 1
