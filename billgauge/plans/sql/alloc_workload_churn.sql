WITH active AS (
  SELECT DISTINCT alloc_name, age
  FROM components JOIN allocation_reports USING (report_file)
  WHERE alloc_name IS NOT NULL
), marked AS (
  SELECT
    report.report_file,
    bool_or(active.age = report.age) AS here,
    bool_or(active.age = report.age + 1) AS just_before,
    bool_or(active.age > report.age) AS earlier
  FROM allocation_reports AS report LEFT JOIN active ON active.age >= report.age
  GROUP BY report.report_file, alloc_name
)
SELECT
  report_file,
  count(*) FILTER (here AND NOT earlier) AS new_names,
  count(*) FILTER (here AND just_before) AS staying_names,
  count(*) FILTER (here AND earlier AND NOT just_before) AS returned_names,
  count(*) FILTER (just_before AND NOT here) AS gone_names,
  count(*) FILTER (here OR earlier) AS names_so_far
FROM marked
GROUP BY ALL
