-- uses: account_figures, current_years
SELECT book_id, year_code, year(end_date)::INT AS fiscal_year,
       round_even(sum(if(code < 2000, value, 0)) / 10000, 0)::BIGINT AS assets_cents,
       round_even(sum(if(code BETWEEN 2000 AND 2999, value, 0)) / 10000, 0)::BIGINT AS equity_liabilities_cents,
       round_even(sum(if(code < 3000, value, 0)) / 10000, 0)::BIGINT AS computed_result_cents,
       round_even(sum(if(code >= 3000, value, 0)) / 10000, 0)::BIGINT AS net_result_cents,
       format('{}{:,}.{:02d}', if(net_result_cents < 0, '-', ''), abs(net_result_cents) // 100,
           abs(net_result_cents) % 100)
           AS net_result_text
FROM book_periods
JOIN current_years USING (book_id)
LEFT JOIN account_figures USING (book_id, year_code)
GROUP BY book_id, year_code, end_date
