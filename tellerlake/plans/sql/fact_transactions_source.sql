SELECT * FROM unified_rows
