SELECT po_line_id, batch_id, ingestion_timestamp, order_date::TIMESTAMP AS record_timestamp, product_id, supplier_id,
    route_id, order_date, receipt_date, qty_ordered, qty_received, unit_cost, purch_currency
FROM purchasing_versions WHERE standing
