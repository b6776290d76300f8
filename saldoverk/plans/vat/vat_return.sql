-- uses: reported_postings, current_months
WITH kept AS (
    SELECT book_id, last_day(post_date) AS month, code, value
    FROM reported_postings
    WHERE current_year
    QUALIFY NOT bool_or(code IN (1650, 2650)) OVER (PARTITION BY book_id, tx_guid)
), months AS (
    SELECT book_id, month,
           round_even(-sum(if(code BETWEEN 3000 AND 3999, value, 0)) / 10000, 0)::BIGINT AS sales_cents,
           round_even(-sum(if(code IN (2611, 2612, 2614), value, 0)) / 10000, 0)::BIGINT AS output_vat_cents,
           round_even(sum(if(code IN (2641, 2645), value, 0)) / 10000, 0)::BIGINT AS input_vat_cents,
           output_vat_cents - input_vat_cents AS payable_cents
    FROM current_months LEFT JOIN kept USING (book_id, month)
    GROUP BY book_id, month
)
SELECT *, sum(payable_cents) OVER (PARTITION BY book_id ORDER BY month)::BIGINT AS payable_to_date_cents FROM months
