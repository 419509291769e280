SELECT name, country, own."localtime", own.pm2_5, count(*) AS readings_24h,
       avg(past.pm2_5) AS mean_24h, max(past.pm2_5) AS max_24h
FROM first_observations own JOIN first_observations past USING (name, country)
WHERE own.pm2_5 >= 0 AND past.pm2_5 >= 0
  AND past."localtime" <= own."localtime" AND past."localtime" > own."localtime" - INTERVAL 24 HOURS
GROUP BY ALL
