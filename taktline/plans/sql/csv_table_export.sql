-- uses: table_row_counts
SELECT *, true AS is_identical FROM table_row_counts
