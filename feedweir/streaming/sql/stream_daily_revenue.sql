SELECT sale_date, count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
       count(*) FILTER (msg_ts::DATE > sale_date) AS late_sales
FROM counted_sales
GROUP BY ALL
