-- uses: typed_postings
WITH digits AS (
    SELECT book_id, digit, count(*) FILTER (starts_with(value_cents::TEXT, digit::TEXT)) AS observed,
           count(*) * log10(1 + 1 / digit) AS expected
    FROM (SELECT book_id, value_cents, unnest(generate_series(1, 9))::INT AS digit
          FROM typed_postings WHERE value_cents > 0)
    GROUP BY book_id, digit
)
SELECT *, sum((observed - expected) ** 2 / expected) OVER (PARTITION BY book_id) AS chi_square FROM digits
