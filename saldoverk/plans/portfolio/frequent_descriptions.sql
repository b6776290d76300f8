-- uses: dated_transactions
SELECT lower(trim(description, ' ')) AS label, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_count
FROM dated_transactions
WHERE label <> ''
GROUP BY label
QUALIFY estimated_count * 500 >= total_count
