-- uses: account_figures
SELECT book_id, year_code, code, round_even(opening / 10000, 0)::BIGINT AS opening_cents,
       round_even(value / 10000, 0)::BIGINT AS closing_cents
FROM account_figures
WHERE code < 3000
