-- uses: account_figures
SELECT book_id, year_code, code, round_even(value / 10000, 0)::BIGINT AS value_cents, posting_count
FROM account_figures
WHERE code >= 3000
