-- What the delivered files hold for each snapshot.
SELECT shop_id, period, count(*) FILTER (segment = 'premium') AS n_premium,
       count(*) FILTER (segment = 'ordinary') AS n_ordinary, count(*) AS n_report_rows,
       sum(round(revenue * 100)::HUGEINT) / 100 AS total_revenue
FROM monthly_close
GROUP BY shop_id, period
