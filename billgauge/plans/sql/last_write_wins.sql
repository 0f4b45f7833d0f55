SELECT
  report_file, resource_id, operation, usage_type, line_id, amount::DOUBLE AS amount,
  cost::DOUBLE AS cost, count(*) OVER series - 1 AS overwritten
FROM usage
WHERE COLUMNS(['resource_id', 'operation', 'usage_type', 'amount', 'cost']) IS NOT NULL
WINDOW series AS (PARTITION BY report_file, resource_id, operation, usage_type)
QUALIFY line_id = max(line_id) OVER series
