-- uses: reported_postings
SELECT book_id, code, count(value_by_own_denom) FILTER (denoms_differ) AS differing_splits,
       round_even(sum(value) / 10000, 0)::BIGINT AS reported_cents,
       round_even(sum(coalesce(value_by_own_denom, value)) / 10000, 0)::BIGINT AS corrected_cents,
       reported_cents - corrected_cents AS error_cents
FROM reported_postings
WHERE code < 3000 OR current_year
GROUP BY book_id, code
HAVING differing_splits > 0
