-- uses: vat_months
SELECT book_id, code, month, value_cents FROM vat_months
