-- uses: opening_balances
SELECT book_id, year_code, code, concat_ws(' ', '#IB', year_code, code, value_cents * 0.01) AS line
FROM opening_balances
