SELECT
  report_file, currency_code, depth,
  if(depth >= 1, product_name, NULL) AS product_name,
  if(depth >= 2, usage_type, NULL) AS usage_type,
  sum(greatest(cost, 0))::DOUBLE AS charges, sum(least(cost, 0))::DOUBLE AS credits,
  sum(cost)::DOUBLE AS net_cost, count(*) AS line_count
FROM (SELECT *, unnest([0, 1, 2]) AS depth FROM usage WHERE cost IS NOT NULL)
GROUP BY ALL
