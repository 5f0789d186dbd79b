-- Stock value and sold-out products per snapshot and segment.
SELECT shop_id, period, coalesce(segment, 'none') AS segment, count(*) AS n_products,
       count(*) FILTER (stock_quantity <= 0) AS n_sold_out,
       sum(held) AS stock_value, sum(if(total_sales = 0, held, 0)) AS unsold_value
FROM (SELECT *, greatest(price, 0) * greatest(stock_quantity, 0) AS held FROM scored_products)
GROUP BY shop_id, period, segment
