-- uses: closing_balances
SELECT book_id, year_code, code, concat_ws(' ', '#UB', year_code, code, value_cents * 0.01) AS line
FROM closing_balances
