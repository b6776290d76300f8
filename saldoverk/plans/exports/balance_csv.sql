-- uses: account_figures
SELECT book_id, year_code, code, fiscal_year, round_even(value / 10000, 0)::BIGINT AS value_cents
FROM account_figures
WHERE code < 3000 AND posting_count > 0
