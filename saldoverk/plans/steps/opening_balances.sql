-- uses: opening_closing_balances
SELECT book_id, year_code, code, opening_cents AS value_cents FROM opening_closing_balances
