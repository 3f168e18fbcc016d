-- uses: judged_lines
SELECT * EXCLUDE (outcome) FROM judged_lines WHERE outcome = 'accepted'
