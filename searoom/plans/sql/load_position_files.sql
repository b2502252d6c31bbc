-- uses: split_csv_lines
SELECT * EXCLUDE (line_no, n_fields) FROM split_csv_lines
