-- needs: clean_lines
SELECT * FROM clean_lines_keep
