-- Amount and cost per billing period, product, operation and usage type; credits are left out.
SELECT
  concat(`bill/BillingPeriodStartDate`, '-', `bill/BillingPeriodEndDate`) AS period,
  `product/ProductName` AS product,
  `lineItem/Operation` AS operation,
  `lineItem/LineItemType` AS item_type,
  `lineItem/UsageType` AS usage_type,
  `pricing/unit` AS usage_unit,
  sum(`lineItem/UsageAmount`) AS metric_amount,
  sum(`lineItem/UnblendedCost`) AS metric_cost,
  `lineItem/CurrencyCode` AS currency
FROM `report-current.csv`
WHERE `lineItem/UnblendedCost` > 0
GROUP BY ALL
