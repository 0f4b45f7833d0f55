SELECT first_line_id, resource_id, copies, reports, ((copies - 1) * cost)::DOUBLE AS excess_cost
FROM (
  SELECT
    * EXCLUDE (line_id, report_file), min(line_id) AS first_line_id, count(*) AS copies,
    count(DISTINCT report_file) AS reports
  FROM usage GROUP BY ALL
)
WHERE copies > 1
