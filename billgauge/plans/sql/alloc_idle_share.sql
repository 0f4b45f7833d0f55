WITH workloads AS (
  SELECT report_file, usage_type, alloc_name, sum(cost)::DOUBLE AS own_cost
  FROM components WHERE alloc_type IS DISTINCT FROM 'idle' GROUP BY ALL
), idle AS (
  SELECT report_file, usage_type, sum(cost)::DOUBLE AS idle_cost
  FROM components WHERE alloc_type = 'idle' GROUP BY ALL
)
SELECT
  workloads.*,
  coalesce(idle_cost, 0) * own_cost / sum(own_cost) OVER (PARTITION BY report_file, usage_type)
    AS idle_share,
  own_cost + idle_share AS total_cost
FROM workloads LEFT JOIN idle USING (report_file, usage_type)
