WITH ledger AS (
  SELECT expense_date, CAST(date_trunc('month', expense_date) AS DATE) AS month,
         strftime(expense_date, '%b %Y') AS month_label, strftime(expense_date, '%Y-%m-%d') AS date_label,
         title, description, category, net_cost, original_cost
  FROM (
    SELECT CASE
             WHEN regexp_full_match(expense_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(expense_date, '%m/%d/%Y') AS DATE)
             WHEN regexp_full_match(expense_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(expense_date, '%Y-%m-%d') AS DATE)
           END AS expense_date,
           expense_title AS title, description,
           upper(substr(categories, 1, 1)) || lower(substr(categories, 2)) AS category,
           my_net_cost AS net_cost, original_cost
    FROM expense_ledger
  )
),
tagged AS (
  SELECT *,
    COALESCE(regexp_matches(lower(title), 'rent|electricity|gas|insurance|wifi|phone|internet|utility|utilities'), FALSE)
      OR COALESCE(regexp_matches(lower(description), 'rent|electricity|gas|insurance|wifi|phone|internet|utility|utilities'), FALSE) AS is_rent_utilities,
    COALESCE(regexp_matches(lower(title), 'groceries|misc|petrol|restaurant|travel|dining|food|shopping'), FALSE)
      OR COALESCE(regexp_matches(lower(description), 'groceries|misc|petrol|restaurant|travel|dining|food|shopping'), FALSE) AS is_misc,
    COALESCE(contains(lower(description), 'car'), FALSE) AS is_car,
    COALESCE(contains(lower(description), 'gym'), FALSE) OR COALESCE(contains(lower(title), 'gym'), FALSE)
      OR COALESCE(contains(lower(title), 'planet fitness'), FALSE) AS is_gym,
    COALESCE(contains(lower(description), 'gym'), FALSE) OR COALESCE(contains(lower(title), 'gym'), FALSE) AS is_gym_script,
    COALESCE(regexp_matches(lower(title), 'gieco|progressive'), FALSE)
      OR COALESCE(regexp_matches(lower(description), 'gieco|progressive'), FALSE) AS is_car_insurance,
    COALESCE(contains(lower(description), 'niece'), FALSE) AS is_named
  FROM ledger
)
SELECT month, strftime(month, '%b %Y') AS month_label,
       CAST(COALESCE(SUM(net_cost) FILTER (WHERE is_rent_utilities), 0) AS DECIMAL(28,4)) AS rent_utilities_net,
       CAST(COALESCE(SUM(net_cost) FILTER (WHERE is_misc), 0) AS DECIMAL(28,4)) AS misc_net
FROM tagged WHERE month IS NOT NULL AND (is_rent_utilities OR is_misc) GROUP BY month
