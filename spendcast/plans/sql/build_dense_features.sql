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
spans AS (
  SELECT customer_id, MIN(invoice_month) AS first_month, MAX(invoice_month) AS last_month
  FROM panel GROUP BY 1
),
grid AS (
  SELECT s.customer_id, s.first_month, CAST(g.m AS DATE) AS invoice_month
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.first_month, s.last_month, INTERVAL 1 MONTH)) AS m) g
),
filled AS (
  SELECT g.customer_id, g.invoice_month, g.first_month, COALESCE(p.target, 0) AS target
  FROM grid g LEFT JOIN panel p USING (customer_id, invoice_month)
),
dense AS (
  SELECT * FROM (
    SELECT customer_id, invoice_month, first_month, target,
           LAG(target, 1) OVER w AS lag_1,
           LAG(target, 2) OVER w AS lag_2,
           LAG(target, 3) OVER w AS lag_3,
           AVG(target) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll_mean_3,
           AVG(target) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS roll_mean_6,
           CAST(month(invoice_month) AS INTEGER) AS month
    FROM filled
    WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_month)
  ) WHERE invoice_month > first_month
)
SELECT customer_id, invoice_month, target, lag_1, lag_2, lag_3, roll_mean_3, roll_mean_6, month FROM dense
