SELECT
  *,
  old_cost / nullif(old_amount, 0) AS old_price,
  new_cost / nullif(new_amount, 0) AS new_price,
  new_amount * old_price AS cost_at_old_price
FROM (
  SELECT
    account_id, product_name, usage_type, pricing_unit, currency_code,
    sum(if(age = 1, amount, 0))::DOUBLE AS old_amount,
    sum(if(age = 0, amount, 0))::DOUBLE AS new_amount,
    sum(if(age = 1, cost, 0))::DOUBLE AS old_cost,
    sum(if(age = 0, cost, 0))::DOUBLE AS new_cost
  FROM charges JOIN usage_reports USING (report_file)
  WHERE age <= 1 AND amount > 0 AND item_type = 'Usage'
  GROUP BY ALL
)
