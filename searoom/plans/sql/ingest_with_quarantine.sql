-- uses: judged_csv_lines
SELECT file_name, if(n_fields < 14, 'short_line', verdict) AS outcome,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM judged_csv_lines
GROUP BY ALL
