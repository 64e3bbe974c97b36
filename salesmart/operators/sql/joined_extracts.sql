-- needs: staged_lines
SELECT * FROM staged_lines
