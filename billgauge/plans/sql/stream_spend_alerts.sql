SELECT
  account_id, currency_code, usage_month, threshold, min(day) AS crossed_on,
  arg_min(to_date, day)::DOUBLE AS cost_to_date
FROM (
  SELECT
    *,
    date_trunc('month', day)::DATE AS usage_month,
    sum(cost) OVER (PARTITION BY account_id, currency_code, usage_month ORDER BY day) AS to_date,
    unnest([100, 1000, 10000]) AS threshold
  FROM charges
  WHERE account_id IS NOT NULL AND currency_code IS NOT NULL AND day IS NOT NULL
)
WHERE to_date >= threshold
GROUP BY ALL
