SELECT *, count(*) OVER series AS versions
FROM (
  SELECT
    period, alloc_name AS resource_id, operation, alloc_type AS item_type, usage_type, report_file,
    sum(amount)::DOUBLE AS amount, sum(cost)::DOUBLE AS cost
  FROM components GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
WINDOW series AS (PARTITION BY period, resource_id, operation, item_type, usage_type)
QUALIFY report_file = max(report_file) OVER series
