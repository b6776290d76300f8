-- uses: header_lines
WITH written AS (
    SELECT book_id, line_no, regexp_extract_all(line, '"(?:\\"|[^"])*"?|[^ \t]+') AS fields FROM header_lines
), parsed AS (
    SELECT book_id, line_no, [
        if(field[1] = '"', replace(regexp_extract(field, '^"((?:\\"|[^"])*)', 1), '\"', '"'), field) FOR field IN fields
    ] AS texts
    FROM written
)
SELECT book_id, line_no, (generate_subscripts(texts, 1) - 1)::INT AS field_no,
       if(texts[1][1] = '#', texts[1], NULL) AS tag, unnest(texts) AS value
FROM parsed
