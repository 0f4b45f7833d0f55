WITH hosts AS (
  SELECT day, sum(cost) AS cost FROM charges
  WHERE product_name = 'Container Hosts' AND currency_code = 'USD' AND day IS NOT NULL
  GROUP BY ALL
), workloads AS (
  SELECT opens::DATE AS day, sum(cost) AS cost FROM components WHERE opens IS NOT NULL GROUP BY ALL
)
SELECT
  day,
  coalesce(hosts.cost, 0)::DOUBLE AS billed,
  coalesce(workloads.cost, 0)::DOUBLE AS allocated,
  (coalesce(hosts.cost, 0) - coalesce(workloads.cost, 0))::DOUBLE AS unallocated,
  coalesce(workloads.cost, 0) / hosts.cost AS coverage
FROM hosts FULL JOIN workloads USING (day)
