SELECT column_name, item, count(*) AS n_films, avg(revenue) AS mean_revenue,
       avg(ln(1 + revenue::DOUBLE)) AS mean_log_revenue
FROM (SELECT DISTINCT * FROM items) JOIN films USING (split, id)
WHERE revenue >= 0
GROUP BY column_name, item
