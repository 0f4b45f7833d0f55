patterns AS (
  SELECT
    ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z' AS iso_time
),

-- Usage lines with their numbers and their UTC day.
usage AS (
  SELECT
    usage_lines.*,
    CASE WHEN regexp_full_match(unblended_cost, number)
      THEN trim(unblended_cost)::DECIMAL(38, 12) END AS cost,
    CASE WHEN regexp_full_match(usage_amount, number)
      THEN trim(usage_amount)::DECIMAL(38, 12) END AS amount,
    make_timestamp(epoch_us(usage_start))::DATE AS day
  FROM usage_lines, patterns
),
charges AS (SELECT * FROM usage WHERE cost > 0),
usage_reports AS (
  SELECT report_file, row_number() OVER (ORDER BY report_file DESC) - 1 AS age
  FROM usage_lines GROUP BY report_file
),

-- Allocation lines with their windows, and as one row per positive cost component.
allocation AS (
  SELECT
    alloc_lines.*,
    window_start || '-' || window_end AS period,
    CASE WHEN regexp_full_match(window_start, iso_time)
      THEN try_strptime(window_start, '%Y-%m-%dT%H:%M:%SZ') END AS opens,
    CASE WHEN regexp_full_match(window_end, iso_time)
      THEN try_strptime(window_end, '%Y-%m-%dT%H:%M:%SZ') END AS closes
  FROM alloc_lines, patterns
),
components AS (
  SELECT
    cells.*,
    CASE WHEN regexp_full_match(cost_cell, number) THEN trim(cost_cell)::DECIMAL(38, 12) END AS cost,
    CASE WHEN regexp_full_match(amount_cell, number)
      THEN trim(amount_cell)::DECIMAL(38, 12) END AS amount
  FROM (
    SELECT
      *,
      unnest(['cpu', 'ram', 'network', 'load_balancer', 'pv']) AS usage_type,
      unnest([cpu_cost, ram_cost, network_cost, load_balancer_cost, pv_cost]) AS cost_cell,
      unnest([cpu_efficiency, ram_efficiency, '0', '0', '0']) AS amount_cell
    FROM allocation
  ) AS cells, patterns
  WHERE cost > 0
),
allocation_reports AS (
  SELECT report_file, row_number() OVER (ORDER BY report_file DESC) - 1 AS age
  FROM alloc_lines GROUP BY report_file
),

-- Each upload of a .csv object once, with the times in its name.
csv_uploads AS (
  SELECT DISTINCT
    *,
    object_key[:-5] AS period,
    try_strptime(period[:14], '%Y%m%d%H%M%S') AS opens,
    try_strptime(period[16:], '%Y%m%d%H%M%S') AS closes,
    regexp_full_match(period, '[0-9]{14}-[0-9]{14}')
      AND opens IS NOT NULL AND closes IS NOT NULL AS well_formed
  FROM bucket_objects
  WHERE ends_with(object_key, '.csv')
),

-- Wide rows, each once; their cells; and the samples of the sound ones.
wide_rows AS (
  SELECT
    *,
    [cell.column_name FOR cell IN cells] AS names,
    ['billing_report_' || name[8:] FOR name IN names IF starts_with(name, 'metric_')] AS metrics,
    [name FOR name IN names IF NOT starts_with(name, 'metric_')] AS label_list,
    coalesce(array_to_string(list_sort(label_list), ','), '') AS label_names,
    len([name FOR name IN names IF regexp_full_match(name, '[A-Za-z_][A-Za-z0-9_]*')]) = len(names)
      AS valid_names,
    valid_names AND len(list_distinct(names)) = len(names) AS well_named
  FROM (SELECT DISTINCT * FROM gauge_rows)
),
wide_cells AS (
  SELECT
    cells.*,
    coalesce(starts_with(column_name, 'metric_'), false) AS is_value,
    CASE
      WHEN cell_text IS NULL THEN if(is_value, 'null_value', 'null_label')
      WHEN is_value AND NOT regexp_full_match(cell_text, number) THEN 'not_numeric'
    END AS fault
  FROM (
    SELECT row_id, generate_subscripts(cells, 1) AS place, unnest(cells, recursive := true)
    FROM wide_rows
  ) AS cells, patterns
),
wide_samples AS (
  SELECT
    row_id, bucket_name, refreshed_at, query_file, labels,
    'billing_report_' || column_name[8:] AS metric,
    try_cast(trim(cell_text) AS DOUBLE) AS value
  FROM wide_rows
  JOIN wide_cells USING (row_id)
  JOIN (
    SELECT
      row_id,
      coalesce(
        string_agg(
          column_name || '="'
            || replace(replace(replace(cell_text, '\', '\\'), '"', '\"'), chr(10), '\n') || '"',
          ',' ORDER BY column_name
        ) FILTER (NOT is_value),
        ''
      ) AS labels
    FROM wide_cells GROUP BY row_id HAVING count(fault) = 0
  ) USING (row_id)
  WHERE well_named AND is_value
),
metric_claims AS (
  SELECT
    *,
    first_value(label_names) OVER writes AS expected_labels,
    first_value(query_file) OVER writes AS owner_file
  FROM (SELECT *, unnest(metrics) AS metric FROM wide_rows WHERE well_named)
  WINDOW writes AS (PARTITION BY bucket_name, metric ORDER BY refreshed_at, query_file, row_id)
),

-- The one scraped sample that counts per series and time, beside the one before it.
settled AS (
  SELECT series_id, make_timestamp(epoch_us(scraped_at)) AS scraped_at, sample_value AS value
  FROM scrape_samples
  WHERE isfinite(sample_value)
  QUALIFY row_number() OVER (
    PARTITION BY series_id, scrape_samples.scraped_at ORDER BY received_at, sample_value DESC
  ) = 1
),
steps AS (
  SELECT *, lag(scraped_at) OVER series AS time_before, lag(value) OVER series AS value_before
  FROM settled
  WINDOW series AS (PARTITION BY series_id ORDER BY scraped_at)
)
