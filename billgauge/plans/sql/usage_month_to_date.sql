WITH days AS (
  SELECT account_id, currency_code, day, sum(cost) AS cost
  FROM charges WHERE day IS NOT NULL GROUP BY ALL
)
SELECT
  this.account_id, this.currency_code, this.day, this.cost::DOUBLE AS day_cost,
  sum(if(date_diff('month', other.day, this.day) = 0, other.cost, 0))::DOUBLE AS month_to_date,
  sum(if(date_diff('month', other.day, this.day) = 1, other.cost, 0))::DOUBLE
    AS prior_month_to_date
FROM days AS this
JOIN days AS other
  ON this.account_id IS NOT DISTINCT FROM other.account_id
  AND this.currency_code IS NOT DISTINCT FROM other.currency_code
  AND day(other.day) <= day(this.day)
GROUP BY ALL
