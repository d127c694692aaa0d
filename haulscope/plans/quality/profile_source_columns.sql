WITH cells AS (
    SELECT 'warehouses' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory', * FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shipments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_shipments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_shipments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipment_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shipment_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'delivery_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM delivery_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
tallies AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
-- Numbers are ordered by their value. All other types have the order of their text.
valued AS (
    SELECT table_name, column_name, n,
           if(data_type = 'TIMESTAMP',
              strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), cell) AS shown,
           if(data_type SIMILAR TO 'BIGINT|INTEGER|DECIMAL.*',
              try_cast(cell AS DECIMAL(30, 2)), 0) AS number
    FROM information_schema.columns LEFT JOIN tallies USING (table_name, column_name)
    WHERE table_name IN ('warehouses', 'products', 'customers', 'inventory', 'customer_orders',
                         'shipments', 'order_shipments', 'shipment_items', 'delivery_events')
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (shown IS NULL), 0)::BIGINT AS null_count,
       count(shown) AS distinct_count,
       any_value(shown ORDER BY number, shown) AS min_value,
       any_value(shown ORDER BY number DESC, shown DESC) AS max_value,
       any_value(shown ORDER BY n DESC, number, shown) AS top_value,
       coalesce(max(n) FILTER (shown IS NOT NULL), 0) AS top_count
FROM valued
GROUP BY table_name, column_name
