WITH reached AS (
  SELECT
    resource_id, usage_start, usage_end,
    max(usage_end) OVER (
      PARTITION BY resource_id ORDER BY usage_start, line_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
  FROM usage_lines
  WHERE resource_id <> '' AND usage_end > usage_start
)
SELECT
  resource_id, span_no::INT AS span_no, min(usage_start) AS span_start, max(usage_end) AS span_end,
  count(*) AS line_count
FROM (
  SELECT
    *,
    sum(if(usage_start <= reach, 0, 1)) OVER (PARTITION BY resource_id ORDER BY usage_start)
      AS span_no
  FROM reached
)
GROUP BY ALL
