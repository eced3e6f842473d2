-- The layers and business terms that the cross-check statements share, derived from the extracts.
WITH
product_cells AS (
    SELECT nullif(COLUMNS(* EXCLUDE (batch_id, partition_date, ingestion_timestamp)), '') AS '\0',
        batch_id, partition_date::VARCHAR AS partition_date, ingestion_timestamp,
        nullif(product_id, '') AS record_id,
        ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY partition_date) AS standing
    FROM product_feed
),
purchasing_cells AS (
    SELECT nullif(COLUMNS(* EXCLUDE (batch_id, partition_date, ingestion_timestamp)), '') AS '\0',
        batch_id, partition_date::VARCHAR AS partition_date, ingestion_timestamp,
        nullif(po_line_id, '') AS record_id,
        ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY partition_date) AS standing
    FROM purchasing_feed
),
sales_cells AS (
    SELECT nullif(COLUMNS(* EXCLUDE (batch_id, partition_date, ingestion_timestamp)), '') AS '\0',
        batch_id, partition_date::VARCHAR AS partition_date, ingestion_timestamp,
        nullif(sales_id, '') AS record_id,
        ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY partition_date) AS standing
    FROM sales_feed
),
stock_cells AS (
    SELECT nullif(COLUMNS(* EXCLUDE (batch_id, partition_date, ingestion_timestamp)), '') AS '\0',
        batch_id, partition_date::VARCHAR AS partition_date, ingestion_timestamp,
        nullif(product_id, '') || '|' || nullif(date, '') AS record_id,
        ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY partition_date) AS standing
    FROM stock_feed
),
market_payloads AS (
    SELECT source_name, batch_id, partition_date, ingestion_timestamp, record_timestamp,
        source_record_id AS record_id, true AS standing, CASE WHEN json_valid(payload) THEN payload END AS fields
    FROM market_bronze
),
video_cells AS (
    SELECT * EXCLUDE (source_name, fields),
        fields ->> 'video_id' AS payload_id, fields ->> 'topic_id' AS topic_id, fields ->> 'query' AS query,
        fields ->> 'channel_title' AS channel_title, fields ->> 'title' AS title,
        fields ->> 'published_at' AS published_at, fields ->> 'view_count' AS view_count,
        fields ->> 'like_count' AS like_count, fields ->> 'comment_count' AS comment_count
    FROM market_payloads WHERE source_name = 'videos'
),
comment_cells AS (
    SELECT * EXCLUDE (source_name, fields),
        fields ->> 'comment_id' AS payload_id, fields ->> 'video_id' AS video_id, fields ->> 'topic_id' AS topic_id,
        fields ->> 'text' AS text, fields ->> 'like_count' AS like_count, fields ->> 'published_at' AS published_at
    FROM market_payloads WHERE source_name = 'comments'
),
product_versions AS (
    SELECT * EXCLUDE (pro_currency) REPLACE (
        CASE WHEN lower(trim(is_active, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(is_active, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_active,
        try_cast(regexp_extract(base_price, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(18, 3)) AS base_price,
        try_cast(regexp_extract(base_cost, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(18, 3)) AS base_cost,
        try_cast(regexp_extract(holding_cost_rate, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(18, 3)) AS holding_cost_rate
    ), pro_currency AS currency FROM product_cells
),
purchasing_versions AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS order_date,
        try_cast(regexp_extract(receipt_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS receipt_date,
        try_cast(try_cast(regexp_extract(qty_ordered, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(10, 0)) AS INT) AS qty_ordered,
        try_cast(try_cast(regexp_extract(qty_received, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(10, 0)) AS INT) AS qty_received,
        try_cast(regexp_extract(unit_cost, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(18, 3)) AS unit_cost
    ) FROM purchasing_cells
),
sales_versions AS (
    SELECT *, (qty * unit_price::DECIMAL(29, 3) * (1 - coalesce(discount_rate, 0)))::DECIMAL(38, 6) AS net_revenue
    FROM (SELECT * REPLACE (
        try_cast(regexp_extract(order_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS order_date,
        try_cast(try_cast(regexp_extract(qty, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(10, 0)) AS INT) AS qty,
        try_cast(regexp_extract(unit_price, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(18, 3)) AS unit_price,
        try_cast(regexp_extract(discount_rate, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(18, 3)) AS discount_rate
    ) FROM sales_cells)
),
stock_versions AS (
    SELECT * EXCLUDE (date) REPLACE (
        try_cast(try_cast(regexp_extract(on_hand_qty, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(10, 0)) AS INT) AS on_hand_qty,
        try_cast(try_cast(regexp_extract(in_transit_qty, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(10, 0)) AS INT) AS in_transit_qty,
        try_cast(try_cast(regexp_extract(reserved_qty, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(10, 0)) AS INT) AS reserved_qty
    ), try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS date_day FROM stock_cells
),
video_versions AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(published_at,
            '^ *(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)? *$', 1)
            AS TIMESTAMP) AS published_at,
        try_cast(try_cast(regexp_extract(view_count, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(19, 0)) AS BIGINT) AS view_count,
        try_cast(try_cast(regexp_extract(like_count, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(19, 0)) AS BIGINT) AS like_count,
        try_cast(try_cast(regexp_extract(comment_count, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(19, 0)) AS BIGINT) AS comment_count
    ), record_id AS video_id FROM video_cells
),
comment_versions AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(published_at,
            '^ *(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)? *$', 1)
            AS TIMESTAMP) AS published_at,
        try_cast(try_cast(regexp_extract(like_count, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
            AS DECIMAL(19, 0)) AS BIGINT) AS like_count
    ), record_id AS comment_id FROM comment_cells
),
product_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC,
        product_code DESC, product_name DESC, category DESC, uom DESC, is_active DESC, currency DESC,
        base_price DESC, base_cost DESC, holding_cost_rate DESC) AS age
    FROM product_versions WHERE product_id IS NOT NULL
),
purchasing_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY po_line_id ORDER BY ingestion_timestamp DESC,
        product_id DESC, supplier_id DESC, route_id DESC, order_date DESC, receipt_date DESC, qty_ordered DESC,
        qty_received DESC, unit_cost DESC, purch_currency DESC) AS age
    FROM purchasing_versions
),
sales_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY ingestion_timestamp DESC,
        product_id DESC, customer_id DESC, channel_id DESC, order_date DESC, qty DESC, unit_price DESC,
        discount_rate DESC, sale_currency DESC) AS age
    FROM sales_versions
),
stock_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, date_day ORDER BY ingestion_timestamp DESC,
        on_hand_qty DESC, in_transit_qty DESC, reserved_qty DESC) AS age
    FROM stock_versions WHERE product_id IS NOT NULL
),
video_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ingestion_timestamp DESC,
        topic_id DESC, query DESC, channel_title DESC, title DESC, published_at DESC, view_count DESC,
        like_count DESC, comment_count DESC) AS age
    FROM video_versions WHERE video_id IS NOT NULL
),
comment_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingestion_timestamp DESC,
        video_id DESC, topic_id DESC, text DESC, like_count DESC, published_at DESC) AS age
    FROM comment_versions WHERE comment_id IS NOT NULL
),
products AS (
    SELECT product_id, product_code, product_name, category, uom, is_active, currency, base_price, base_cost,
        holding_cost_rate
    FROM product_ranks WHERE age = 1
),
purchases AS (
    SELECT po_line_id, product_id, supplier_id, route_id, order_date, receipt_date, qty_ordered, qty_received,
        unit_cost, purch_currency, (qty_ordered * unit_cost::DECIMAL(29, 3))::DECIMAL(29, 3) AS total_cost
    FROM purchasing_ranks WHERE age = 1 AND product_id IS NOT NULL
),
sales AS (
    SELECT sales_id, product_id, customer_id, channel_id, order_date, qty, unit_price, discount_rate, sale_currency,
        net_revenue
    FROM sales_ranks WHERE age = 1 AND product_id IS NOT NULL
),
stock AS (SELECT product_id, date_day, on_hand_qty, in_transit_qty, reserved_qty FROM stock_ranks WHERE age = 1),
videos AS (
    SELECT video_id, topic_id, query AS search_query, channel_title, title AS video_title, published_at, view_count,
        like_count, comment_count
    FROM video_ranks WHERE age = 1
),
comments AS (
    SELECT comment_id, video_id, topic_id, text AS comment_text, like_count, published_at
    FROM comment_ranks WHERE age = 1 AND NOT regexp_full_match(text, '\p{Zs}*')
),
days AS (SELECT DATE '2025-01-01' + range::INT AS date_day FROM range(365)),
weeks AS (SELECT range::INT + 1 AS week, DATE '2025-01-06' + 7 * range::INT AS week_start FROM range(51)),
demand_lines AS (SELECT * FROM sales WHERE qty > 0 AND year(order_date) = 2025),
daily_demand AS (
    SELECT p.product_id, date_day, coalesce(sum(qty), 0)::BIGINT AS units
    FROM (SELECT DISTINCT product_id FROM demand_lines) p JOIN days ON true
    LEFT JOIN demand_lines l ON l.product_id = p.product_id AND order_date = date_day
    GROUP BY ALL
),
weekly_demand AS (
    SELECT product_id, week, week_start, sum(units)::BIGINT AS units
    FROM daily_demand JOIN weeks ON week_start = date_trunc('week', date_day) GROUP BY ALL
),
receipts AS (SELECT *, (receipt_date - order_date)::INT AS lead_days FROM purchases WHERE receipt_date >= order_date),
stock_counts AS (SELECT * FROM stock WHERE year(date_day) = 2025 AND on_hand_qty IS NOT NULL),
search_hits AS (
    SELECT partition_date, batch_id, ingestion_timestamp, topic_id, line_no, query,
        generate_subscripts(items, 1)::INT AS hit_position, unnest(items).id.videoId AS video_id
    FROM (FROM search_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY partition_date, topic_id))
    JOIN (FROM search_topics QUALIFY line_no = min(line_no) OVER (PARTITION BY topic_id)) USING (topic_id)
),
video_owners AS (
    FROM search_hits WHERE hit_position <= 10 AND video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY partition_date, video_id ORDER BY line_no) = 1
),
video_details AS (
    SELECT partition_date, item.id AS video_id, item.snippet.channelTitle AS channel_title,
        item.snippet.title AS title, item.snippet.publishedAt AS published_at,
        item.statistics.viewCount AS view_count, item.statistics.likeCount AS like_count,
        item.statistics.commentCount AS comment_count
    FROM (SELECT partition_date, response_id, generate_subscripts(items, 1) AS place, unnest(items) AS item
        FROM video_responses)
    QUALIFY row_number() OVER (PARTITION BY partition_date, item.id ORDER BY response_id DESC, place) = 1
),
landed_videos AS (
    SELECT * EXCLUDE (line_no, hit_position) FROM video_owners JOIN video_details USING (partition_date, video_id)
),
landed_comments AS (
    SELECT partition_date, thread.id AS comment_id, batch_id, ingestion_timestamp, video_id, topic_id,
        thread.snippet.textDisplay AS text, thread.snippet.likeCount AS like_count,
        thread.snippet.publishedAt AS published_at
    FROM landed_videos JOIN (
        SELECT partition_date, video_id, unnest(items[1:20]).snippet.topLevelComment AS thread
        FROM (FROM comment_responses
            QUALIFY response_id = max(response_id) OVER (PARTITION BY partition_date, video_id))
        WHERE error IS NULL
    ) USING (partition_date, video_id)
    WHERE thread IS NOT NULL
)
