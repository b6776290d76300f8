-- uses: ledgers
SELECT book_id, split_guid, if(code = 1510, 'customer', 'vendor') AS side, party_id,
       row_number() OVER party AS entry_no,
       post_date, invoice_id, round_even(value / 10000, 0)::BIGINT AS value_cents,
       round_even(sum(value) OVER party / 10000, 0)::BIGINT AS balance_cents
FROM (SELECT *, CASE code WHEN 1510 THEN customer_id WHEN 2440 THEN vendor_id END AS party_id FROM ledgers)
WHERE mode = 'best' AND party_id IS NOT NULL
WINDOW party AS (PARTITION BY book_id, code, party_id ORDER BY post_date, tx_guid, split_guid)
