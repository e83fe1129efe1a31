"""DuckDB reference SQL for the expected results of the orders queries."""

CUSTOMER_MERGE = """
SELECT customer_id, fullname, sales_order_id, order_date, total_due
FROM catalog_customers JOIN catalog_orders USING (customer_id)
"""

FEED_MESSAGES = f"""
SELECT '{{' || concat_ws(',',
    '"CustomerID":' || customer_id,
    '"Fullname":' || if(fullname IS NULL, NULL, to_json(fullname)::VARCHAR),
    '"SalesOrderID":' || sales_order_id,
    '"OrderDate":"' || strftime(order_date, '%Y-%m-%dT%H:%M:%S.%g') || '"',
    '"TotalDue":' || total_due) || '}}' AS value
FROM ({CUSTOMER_MERGE})
"""

FEED_RECONCILIATION = """
WITH c AS (SELECT customer_id, count(*) AS n FROM catalog_customers GROUP BY ALL),
o AS (
    SELECT customer_id, count(*) AS n, count(DISTINCT sales_order_id) AS ids, sum(total_due) AS due
    FROM catalog_orders GROUP BY ALL)
SELECT coalesce(c.customer_id, o.customer_id) AS customer_id,
    CASE WHEN coalesce(c.customer_id, o.customer_id) IS NULL THEN 'null_id'
         WHEN o.n IS NULL THEN 'no_orders'
         WHEN c.n IS NULL THEN 'unknown_customer'
         WHEN c.n > 1 THEN 'repeated_customer'
         WHEN o.n > o.ids THEN 'repeated_orders'
         ELSE 'ok' END AS status,
    coalesce(c.n, 0) AS customer_rows,
    coalesce(o.n, 0) AS order_rows,
    coalesce(o.ids, 0) AS distinct_orders,
    o.due::DECIMAL(24, 2) AS total_due,
    if(c.customer_id = o.customer_id, c.n * o.n, 0) AS message_count
FROM c FULL JOIN o ON c.customer_id IS NOT DISTINCT FROM o.customer_id
"""
