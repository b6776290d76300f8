-- uses: reported_postings
SELECT *, round((12 * vat25_cents + 25 * vat12_cents + 50 * vat6_cents) / 3)::BIGINT AS implied_sales_cents
FROM (
    SELECT book_id, tx_guid,
           round_even(-sum(if(code BETWEEN 3000 AND 3999, value, 0)) / 10000, 0)::BIGINT AS sales_cents,
           round_even(-sum(if(code = 2611, value, 0)) / 10000, 0)::BIGINT AS vat25_cents,
           round_even(-sum(if(code = 2612, value, 0)) / 10000, 0)::BIGINT AS vat12_cents,
           round_even(-sum(if(code = 2613, value, 0)) / 10000, 0)::BIGINT AS vat6_cents
    FROM reported_postings
    WHERE current_year
    GROUP BY book_id, tx_guid
    HAVING bool_or(code BETWEEN 3000 AND 3999)
)
WHERE abs(sales_cents - implied_sales_cents) > 100
