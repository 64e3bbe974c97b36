-- needs: latest
SELECT * FROM order_lines_latest
