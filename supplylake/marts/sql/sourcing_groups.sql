WITH RECURSIVE offers AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS suppliers
    FROM (SELECT DISTINCT supplier_id, product_id FROM purchases WHERE supplier_id IS NOT NULL)
),
links AS (SELECT DISTINCT a.supplier_id AS here, b.supplier_id AS there FROM offers a JOIN offers b USING (product_id)),
reachable(supplier_id, other) AS (
    FROM links UNION SELECT supplier_id, there FROM reachable JOIN links ON here = other
),
grouped AS (
    FROM offers JOIN (SELECT supplier_id, min(other) AS group_id FROM reachable GROUP BY ALL) USING (supplier_id)
)
SELECT DISTINCT supplier_id, group_id, count(DISTINCT supplier_id) OVER (PARTITION BY group_id) AS group_suppliers,
    count(DISTINCT product_id) OVER (PARTITION BY group_id) AS group_products,
    count(*) FILTER (suppliers = 1) OVER (PARTITION BY supplier_id) AS sole_products
FROM grouped
