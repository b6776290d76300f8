-- uses: vat_months
SELECT book_id, code, month, debit_cents, credit_cents FROM vat_months
