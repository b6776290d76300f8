-- uses: reported_postings, numbered_vouchers
SELECT book_id, split_guid, code, count(voucher_no) OVER account AS entry_no, voucher_no, p.post_date,
       round_even(value / 10000, 0)::BIGINT AS value_cents,
       round_even(sum(value) OVER account / 10000, 0)::BIGINT AS balance_cents
FROM reported_postings p LEFT JOIN numbered_vouchers USING (book_id, tx_guid)
WHERE code < 3000 OR current_year
WINDOW account AS (PARTITION BY book_id, code ORDER BY voucher_no NULLS FIRST, split_guid)
QUALIFY current_year
