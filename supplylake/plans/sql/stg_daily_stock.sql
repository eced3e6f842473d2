SELECT record_id AS source_record_id, batch_id, ingestion_timestamp, date_day::TIMESTAMP AS record_timestamp,
    product_id, date_day AS stock_date, on_hand_qty, in_transit_qty, reserved_qty
FROM stock_versions WHERE standing
