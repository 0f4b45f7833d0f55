WITH
labelled AS (
  SELECT
    line_id, report_file, cost,
    [product_name, operation, item_type, usage_type, pricing_unit, currency_code] AS spelt
  FROM charges
  WHERE list_count(spelt) = 6
),
uses AS (SELECT line_id, unnest(range(6)) AS label, unnest(spelt) AS spelling FROM labelled),
standards AS (
  SELECT
    label, spelling,
    first(spelling) OVER (
      PARTITION BY label, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling
    ) AS standard
  FROM uses
  GROUP BY label, spelling
),
respelt AS (
  SELECT line_id, list(standard ORDER BY label) AS labels
  FROM uses JOIN standards USING (label, spelling)
  GROUP BY line_id
)
SELECT
  report_file, labels[1] AS product_name, labels[2] AS operation, labels[3] AS item_type,
  labels[4] AS usage_type, labels[5] AS pricing_unit, labels[6] AS currency_code,
  sum(cost)::DOUBLE AS cost, count(*) AS line_count, count(DISTINCT spelt) AS source_series,
  coalesce(sum(cost) FILTER (spelt != labels), 0)::DOUBLE AS respelled_cost
FROM labelled JOIN respelt USING (line_id)
GROUP BY report_file, labels
