-- Runs of consecutive months in which a product keeps its price.
WITH marked AS (
    SELECT *, period = max(period) OVER (PARTITION BY shop_id) AS is_latest,
           lag(price) OVER months = price
           AND lag(period) OVER months + INTERVAL 1 MONTH = period AS continues
    FROM clean_erp
    WINDOW months AS (PARTITION BY shop_id, product_id ORDER BY period)
), runs AS (
    SELECT *, max(period) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY shop_id, product_id ORDER BY period) AS valid_from
    FROM marked
)
SELECT shop_id, product_id, valid_from, (max(period) + INTERVAL 1 MONTH)::DATE AS valid_to,
       price, count(*)::INTEGER AS n_months, bool_or(is_latest) AS is_current
FROM runs
GROUP BY shop_id, product_id, valid_from, price
