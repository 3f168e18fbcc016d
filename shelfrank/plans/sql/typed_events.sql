-- uses: judged_lines
SELECT * EXCLUDE (file_name, line_no, outcome) FROM judged_lines
