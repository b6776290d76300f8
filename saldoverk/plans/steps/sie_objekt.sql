-- uses: dimension_objects
SELECT book_id, object_id, line FROM dimension_objects
