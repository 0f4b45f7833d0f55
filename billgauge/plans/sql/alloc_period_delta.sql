SELECT
  alloc_name, usage_type, now::DOUBLE AS current_cost, before::DOUBLE AS prior_cost,
  (now - before)::DOUBLE AS delta, now / nullif(before, 0) AS ratio,
  CASE WHEN before = 0 THEN 'new' WHEN now = 0 THEN 'gone' ELSE 'both' END AS status
FROM (
  SELECT
    alloc_name, usage_type, sum(if(age = 0, cost, 0)) AS now, sum(if(age = 1, cost, 0)) AS before
  FROM components JOIN allocation_reports USING (report_file)
  WHERE age <= 1
  GROUP BY ALL
)
