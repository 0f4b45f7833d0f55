SELECT
  report_file, column_name,
  count(*) FILTER (cell IS NULL) AS null_cells,
  count(cell) - count(value) AS invalid_cells,
  count(*) FILTER (value < 0) AS negative_cells,
  count(*) FILTER (value = 0) AS zero_cells,
  count(*) FILTER (value > 0) AS positive_cells,
  coalesce(sum(value) FILTER (value > 0), 0)::DOUBLE AS positive_sum,
  first(cell ORDER BY line_id) FILTER (cell IS NOT NULL AND value IS NULL) AS first_invalid
FROM (
  SELECT *, CASE WHEN regexp_full_match(cell, number) THEN trim(cell)::DECIMAL(38, 12) END AS value
  FROM alloc_lines UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (
      cpu_efficiency, cpu_cost, ram_efficiency, ram_cost, network_cost, load_balancer_cost, pv_cost
    )
  ), patterns
)
GROUP BY ALL
