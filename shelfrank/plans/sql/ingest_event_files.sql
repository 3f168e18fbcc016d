-- uses: judged_lines
SELECT file_name, outcome, count(*) AS line_count FROM judged_lines GROUP BY ALL
