SELECT report_file, currency_code, outcome, count(*) AS line_count, sum(cost)::DOUBLE AS cost
FROM (
  SELECT
    *,
    [
      bill_start, bill_end, product_name, operation,
      item_type, usage_type, pricing_unit, currency_code
    ] AS labels,
    CASE
      WHEN cost IS NULL THEN 'bad_cost'
      WHEN cost = 0 THEN 'zero_cost'
      WHEN cost < 0 THEN 'negative_cost'
      WHEN list_count(labels) < 8 THEN 'null_label'
      WHEN count(amount) FILTER (cost > 0) OVER (PARTITION BY report_file, labels) = 0
        THEN 'no_amount'
      ELSE 'exported'
    END AS outcome
  FROM usage
)
GROUP BY ALL
