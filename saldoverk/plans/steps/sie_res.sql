-- uses: period_results
SELECT book_id, year_code, code, concat_ws(' ', '#RES', year_code, code, value_cents * 0.01) AS line FROM period_results
