-- uses: typed_postings
WITH months AS (
    SELECT book_id, code, lower(trim(description, ' ')) AS label, value_cents, last_day(post_date) AS month,
           count(*) AS n
    FROM typed_postings
    WHERE code >= 3000 AND value_cents <> 0 AND label <> ''
    GROUP BY ALL
), starts AS (
    SELECT *, datediff('month', lag(month) OVER series, month) IS DISTINCT FROM 1 AS starts_run
    FROM months
    WINDOW series AS (PARTITION BY book_id, code, label, value_cents ORDER BY month)
), runs AS (
    SELECT *, max(month) FILTER (starts_run) OVER series AS first_month
    FROM starts
    WINDOW series AS (PARTITION BY book_id, code, label, value_cents ORDER BY month)
)
SELECT book_id, code, label, value_cents, first_month, max(month) AS last_month, count(*)::INT AS month_count,
       sum(n)::BIGINT AS posting_count
FROM runs
GROUP BY ALL
HAVING count(*) >= 3
