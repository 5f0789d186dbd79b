-- Products grouped by chains of shared SKUs.
WITH RECURSIVE links AS (
    SELECT DISTINCT shop_id, product_id, id_web FROM clean_bridge
), reachable AS (
    SELECT shop_id, product_id, product_id AS other FROM links
    UNION
    SELECT reachable.shop_id, reachable.product_id, far.product_id
    FROM reachable
    JOIN links near ON near.shop_id = reachable.shop_id AND near.product_id = other
    JOIN links far ON far.shop_id = near.shop_id AND far.id_web = near.id_web
)
SELECT reachable.shop_id, reachable.product_id, min(other) AS group_id,
       count(DISTINCT other) AS n_products, count(DISTINCT id_web) AS n_skus
FROM reachable JOIN links ON links.shop_id = reachable.shop_id AND links.product_id = other
GROUP BY reachable.shop_id, reachable.product_id
