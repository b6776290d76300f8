-- uses: reported_postings
WITH nets AS (
    SELECT book_id, tx_guid, code, sum(value) AS net,
           sum(greatest(sum(value), 0)) OVER (PARTITION BY book_id, tx_guid) AS debited
    FROM reported_postings
    WHERE current_year
    GROUP BY book_id, tx_guid, code
)
SELECT book_id, c.code AS credit_code, d.code AS debit_code, sum(-c.net / 1e6 * (d.net / d.debited)) AS amount,
       count(*) AS voucher_count
FROM nets c JOIN nets d USING (book_id, tx_guid)
WHERE c.net < 0 AND d.net > 0
GROUP BY ALL
