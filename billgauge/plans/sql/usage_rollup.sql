SELECT
  bill_start, bill_end, bill_start || '-' || bill_end AS period, product_name AS product, operation,
  item_type, usage_type, pricing_unit AS usage_unit, sum(amount)::DOUBLE AS metric_amount,
  sum(cost)::DOUBLE AS metric_cost, currency_code AS currency
FROM charges JOIN usage_reports USING (report_file)
WHERE age = 0
GROUP BY ALL
