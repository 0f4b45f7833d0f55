SELECT
  date_trunc('hour', make_timestamp(epoch_us(usage_start))) AS hour_start, product_name,
  currency_code, sum(cost)::DOUBLE AS cost, count(*) AS line_count,
  max(cost)::DOUBLE AS max_line_cost
FROM charges
WHERE usage_start IS NOT NULL
GROUP BY ALL
