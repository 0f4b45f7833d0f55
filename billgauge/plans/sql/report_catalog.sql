SELECT
  bucket_name, period, well_formed,
  if(well_formed, opens, NULL) AS period_start,
  if(well_formed, closes, NULL) AS period_end,
  period_end < TIMESTAMP '2025-06-25' AS past_due,
  well_formed AND dense_rank() OVER (PARTITION BY bucket_name, well_formed ORDER BY period DESC) <= 3
    AS recent,
  count(*) OVER report AS uploads, modified_at, strlen(body) AS size_bytes
FROM csv_uploads
WINDOW report AS (PARTITION BY bucket_name, period)
QUALIFY row_number() OVER (report ORDER BY modified_at DESC, object_id DESC) = 1
