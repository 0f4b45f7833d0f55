WITH
uses AS (
  SELECT label_name, upper(trim(spelling, ' ')) AS folded, spelling, currency, cost
  FROM (SELECT *, upper(trim(currency_code, ' ')) AS currency FROM charges) UNPIVOT (
    spelling FOR label_name IN (
      product_name, operation, item_type, usage_type, pricing_unit, currency_code
    )
  )
),
usual AS (
  SELECT
    label_name, folded, count(*) AS spellings,
    first(spelling ORDER BY lines DESC, spelling) AS usual_spelling
  FROM (SELECT label_name, folded, spelling, count(*) AS lines FROM uses GROUP BY ALL)
  GROUP BY ALL
)
SELECT
  label_name, folded, spellings, usual_spelling, currency,
  count(*) FILTER (spelling != usual_spelling) AS other_lines,
  coalesce(sum(cost) FILTER (spelling != usual_spelling), 0)::DOUBLE AS other_cost
FROM uses JOIN usual USING (label_name, folded)
WHERE spellings > 1
GROUP BY ALL
