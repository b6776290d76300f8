-- uses: whole_documents
SELECT * EXCLUDE (mode) FROM whole_documents WHERE mode = 'best'
