SELECT
  report_file, alloc_name, usage_type,
  sum(cost)::DOUBLE AS cost,
  sum(cost * amount::DOUBLE) / sum(cost) AS efficiency,
  sum(cost * greatest(1 - amount, 0)::DOUBLE) AS wasted_cost
FROM components
WHERE usage_type IN ('cpu', 'ram') AND amount >= 0
GROUP BY ALL
