WITH lines AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
    END AS invoice_ts
  FROM invoice_lines
),
panel AS (
  SELECT customer_id,
         CAST(date_trunc('month', invoice_ts) AS DATE) AS invoice_month,
         CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(20,0)) * unit_price), 0) AS DOUBLE) AS target
  FROM lines
  WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL
  GROUP BY 1, 2
),
observed AS (
  SELECT customer_id, invoice_month, target,
         CAST(isodow(invoice_month) - 1 AS INTEGER) AS day_of_week,
         CAST(weekofyear(invoice_month) AS INTEGER) AS week_of_year,
         CAST(month(invoice_month) AS INTEGER) AS month,
         AVG(target) OVER (PARTITION BY customer_id) AS avg_target,
         MAX(target) OVER (PARTITION BY customer_id) AS max_target,
         MIN(target) OVER (PARTITION BY customer_id) AS min_target,
         COUNT(target) OVER (PARTITION BY customer_id) AS count_records,
         COALESCE(LAG(target) OVER w, 0) AS lag_1,
         COALESCE(CASE WHEN COUNT(target) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
                       THEN AVG(target) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END, 0) AS rolling_3_mean
  FROM panel
  WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_month)
)
SELECT * FROM observed
