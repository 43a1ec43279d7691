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
)
SELECT customer_id, invoice_month,
       AVG(target) OVER w AS avg_prior,
       MAX(target) OVER w AS max_prior,
       MIN(target) OVER w AS min_prior,
       COUNT(target) OVER w AS count_prior
FROM panel
WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
