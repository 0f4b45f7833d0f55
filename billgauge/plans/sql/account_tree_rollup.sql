WITH RECURSIVE above(account_id, ancestor) AS (
  SELECT account_id, account_id FROM billing_accounts
  UNION
  SELECT above.account_id, parent.account_id
  FROM above
  JOIN billing_accounts AS child ON child.account_id = above.ancestor
  JOIN billing_accounts AS parent ON parent.account_id = child.parent_id
), roots AS (
  SELECT child.account_id AS root_id
  FROM billing_accounts AS child
  ANTI JOIN billing_accounts AS parent ON parent.account_id = child.parent_id
), paths AS (
  SELECT account_id AS ancestor, max(root_id) AS root_id, count(*) - 1 AS steps
  FROM above LEFT JOIN roots ON root_id = above.ancestor
  GROUP BY account_id
)
SELECT
  ancestor AS account_id, currency_code,
  sum(if(ancestor = above.account_id, cost, 0))::DOUBLE AS own_cost,
  sum(cost)::DOUBLE AS subtree_cost, count(DISTINCT above.account_id) AS paying_accounts,
  root_id, if(root_id IS NULL, NULL, steps)::INT AS depth
FROM charges JOIN above USING (account_id) JOIN paths USING (ancestor)
WHERE currency_code IS NOT NULL
GROUP BY ALL
