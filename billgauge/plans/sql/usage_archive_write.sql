SELECT
  report_file, currency_code, count(*) AS line_count, count(cost) AS cost_lines,
  count(amount) AS amount_lines, sum(cost)::DOUBLE AS net_cost,
  min(usage_start) AS first_usage, max(usage_start) AS last_usage
FROM usage
GROUP BY ALL
