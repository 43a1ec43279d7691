-- The change with the greatest number is the current one of its customer and month.
SELECT customer_id, invoice_month, target, change_no
FROM panel_changes
QUALIFY row_number() OVER (PARTITION BY customer_id, invoice_month ORDER BY change_no DESC) = 1
