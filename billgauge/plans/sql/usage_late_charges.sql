SELECT
  usage_month, currency_code, report_file, count(*) AS line_count, sum(cost)::DOUBLE AS net_cost,
  (sum(sum(cost)) OVER (PARTITION BY usage_month, currency_code ORDER BY report_file))::DOUBLE
    AS known_cost,
  report_file[:6] > strftime(usage_month, '%Y%m') AS late
FROM (SELECT *, date_trunc('month', day)::DATE AS usage_month FROM usage)
WHERE cost IS NOT NULL AND day IS NOT NULL
GROUP BY usage_month, currency_code, report_file
