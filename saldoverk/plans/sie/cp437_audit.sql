-- uses: cp437_lines
SELECT book_id, line_no, line,
       array_to_string([letters[i] FOR i IN generate_series(1, len(letters)) IF bytes[i] IS NULL], '') AS bad_chars,
       (len(bytes) - list_count(bytes))::INT AS bad_count
FROM cp437_lines
WHERE list_count(bytes) < len(bytes)
