-- uses: conformed_lines
SELECT * EXCLUDE (source_name) FROM conformed_lines WHERE source_name = 'doordash'
