SELECT
  report_file, currency_code, team, sum(cost)::DOUBLE AS cost,
  sum(if(tag IS NULL AND team IS NOT NULL, cost, 0))::DOUBLE AS inherited_cost,
  count(*) AS line_count
FROM (
  SELECT
    *,
    nullif(lower(trim(tag_team, ' ')), '') AS tag,
    CASE WHEN resource_id <> '' AND usage_start IS NOT NULL
      THEN last_value(tag IGNORE NULLS)
        OVER (PARTITION BY resource_id ORDER BY usage_start NULLS LAST, line_id)
      ELSE tag
    END AS team
  FROM usage
)
WHERE cost > 0
GROUP BY ALL
