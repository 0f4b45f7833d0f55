-- Cost and efficiency per window, workload and cost component, from one scan of the report.
SELECT
  concat(`start`, '-', `end`) AS period,
  name AS resourceId,
  name AS product,
  operation,
  type AS item_type,
  name AS item_description,
  usage_type,
  '0' AS usage_unit,
  sum(amount) AS metric_amount,
  sum(cost) AS metric_cost,
  'USD' AS currency
FROM `report-current.csv`
LATERAL VIEW stack(
  5,
  'cpu', cpuEfficiency, cpuCost,
  'ram', ramEfficiency, ramCost,
  'network', '0', networkCost,
  'load_balancer', '0', loadBalancerCost,
  'pv', '0', pvCost
) AS usage_type, amount, cost
WHERE cost > 0
GROUP BY ALL
