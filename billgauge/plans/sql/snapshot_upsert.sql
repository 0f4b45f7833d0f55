SELECT
  account_id, resource_id, usage_type, currency_code,
  CASE WHEN max(age) = 0 THEN 'added' WHEN min(age) = 1 THEN 'kept' ELSE 'replaced' END AS status,
  coalesce(sum(cost) FILTER (age = 0), sum(cost))::DOUBLE AS value,
  (sum(cost) FILTER (age = 1))::DOUBLE AS old_value
FROM charges JOIN usage_reports USING (report_file)
WHERE age <= 1 AND COLUMNS(['account_id', 'resource_id', 'usage_type', 'currency_code']) IS NOT NULL
GROUP BY ALL
