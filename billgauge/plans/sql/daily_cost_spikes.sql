SELECT
  account_id, product_name, currency_code, day, cost::DOUBLE AS day_cost,
  typical::DOUBLE AS baseline, days::INT AS history_days, cost / typical AS ratio
FROM (
  SELECT *, median(cost) OVER history AS typical, count(*) OVER history AS days
  FROM (
    SELECT account_id, product_name, currency_code, day, sum(cost) AS cost
    FROM charges WHERE day IS NOT NULL GROUP BY ALL
  )
  WINDOW history AS (
    PARTITION BY account_id, product_name, currency_code ORDER BY day
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
  )
)
WHERE days >= 7 AND cost > 3 * typical
