SELECT column_name, (SELECT COUNT(*) FROM invoice_lines) AS row_count, null_count
FROM (
  SELECT 'invoice_no' AS column_name, COUNT(*) FILTER (WHERE invoice_no IS NULL) AS null_count FROM invoice_lines
  UNION ALL SELECT 'stock_code', COUNT(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
  UNION ALL SELECT 'description', COUNT(*) FILTER (WHERE description IS NULL) FROM invoice_lines
  UNION ALL SELECT 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
  UNION ALL SELECT 'invoice_date', COUNT(*) FILTER (WHERE invoice_date IS NULL) FROM invoice_lines
  UNION ALL SELECT 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM invoice_lines
  UNION ALL SELECT 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
  UNION ALL SELECT 'country', COUNT(*) FILTER (WHERE country IS NULL) FROM invoice_lines
)
