-- uses: statement_summary
SELECT book_id, year_code, assets_cents, equity_liabilities_cents, computed_result_cents FROM statement_summary
