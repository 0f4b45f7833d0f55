SELECT
  line_id, usage_type, report_file, period, alloc_name AS resource_id, operation,
  alloc_type AS item_type, amount::DOUBLE AS metric_amount, cost::DOUBLE AS metric_cost
FROM components
