-- uses: voucher_register
WITH weighed AS (
    SELECT *, sum(debit_cents) OVER (PARTITION BY book_id ORDER BY voucher_no) AS cumulative,
           sum(debit_cents) OVER (PARTITION BY book_id) AS total
    FROM voucher_register
), picks AS (
    SELECT book_id, point, min(voucher_no) AS voucher_no
    FROM (SELECT *, unnest(generate_series(1, 25)) AS point FROM weighed WHERE total > 0)
    WHERE 50 * cumulative >= (2 * point - 1) * total
    GROUP BY book_id, point
)
SELECT book_id, tx_guid, voucher_no, debit_cents, cumulative::BIGINT AS cumulative_cents, count(*)::INT AS hits
FROM picks JOIN weighed USING (book_id, voucher_no)
GROUP BY ALL
