SELECT
  report_file, currency_code, product_name,
  (row_number() OVER (product ORDER BY sum(cost) DESC, resource_id))::INT AS position,
  resource_id, sum(cost)::DOUBLE AS cost, sum(cost) / sum(sum(cost)) OVER product AS share
FROM charges
WHERE resource_id <> ''
GROUP BY report_file, currency_code, product_name, resource_id
WINDOW product AS (PARTITION BY report_file, currency_code, product_name)
QUALIFY position <= 10
