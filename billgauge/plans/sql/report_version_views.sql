SELECT
  report_kind, report_file, age::INT AS version_rank,
  'report-' || if(age = 0, 'current', age::VARCHAR) || '.csv' AS view_name,
  count(*) AS line_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (
  SELECT 'usage' AS report_kind, report_file, age, line_id
  FROM usage_lines JOIN usage_reports USING (report_file)
  UNION ALL
  SELECT 'allocation', report_file, age, line_id
  FROM alloc_lines JOIN allocation_reports USING (report_file)
)
GROUP BY ALL
