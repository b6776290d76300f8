-- uses: ledgers
WITH amounts AS (
    SELECT book_id, if(code < 4000, 'customer', 'vendor') AS party_side,
           if(code < 4000, customer_id, vendor_id) AS party_id,
           round_even(sum(if(code < 4000, -value, value)) / 10000, 0)::BIGINT AS amount_cents
    FROM ledgers
    WHERE mode = 'best' AND current_year AND code BETWEEN 3000 AND 7999 AND party_id IS NOT NULL
    GROUP BY book_id, party_side, party_id
)
SELECT book_id, party_side AS side,
       row_number() OVER (PARTITION BY book_id, party_side ORDER BY amount_cents DESC, party_id)::INT AS party_rank,
       party_id, amount_cents, amount_cents / sum(amount_cents) OVER (PARTITION BY book_id, party_side) AS share
FROM amounts
WHERE amount_cents > 0
QUALIFY party_rank <= 10
