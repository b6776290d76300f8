-- uses: account_figures
SELECT book_id, kind, level,
       CASE level WHEN 'account' THEN code WHEN 'group' THEN trunc(code / 100) WHEN 'class' THEN trunc(code / 1000)
                  ELSE 0 END::INT AS node,
       round_even(sum(value) FILTER (year_code = 0) / 10000, 0)::BIGINT AS current_cents,
       round_even(sum(value) FILTER (year_code = -1) / 10000, 0)::BIGINT AS previous_cents,
       current_cents - previous_cents AS change_cents,
       change_cents / nullif(abs(previous_cents), 0) AS change_ratio
FROM (SELECT *, unnest(['account', 'group', 'class', 'total']) AS level FROM account_figures)
GROUP BY book_id, kind, level, node
