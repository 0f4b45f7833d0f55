SELECT
  period, alloc_name AS resource_id, alloc_name AS product, operation, alloc_type AS item_type,
  alloc_name AS item_description, usage_type, '0' AS usage_unit,
  sum(amount)::DOUBLE AS metric_amount, sum(cost)::DOUBLE AS metric_cost, 'USD' AS currency
FROM components JOIN allocation_reports USING (report_file)
WHERE age = 0
GROUP BY ALL
