-- Per UTC arrival day: events, missing event times, late and earlier-day arrivals, max lag.
WITH ev AS (SELECT DISTINCT * FROM add_to_cart_data)
SELECT CAST(timezone('UTC', received_time) AS DATE) AS arrival_date,
       count(*) AS events,
       count(*) FILTER (WHERE event_time IS NULL) AS no_event_time,
       count(*) FILTER (WHERE epoch_us(received_time) - epoch_us(event_time) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE CAST(timezone('UTC', event_time) AS DATE)
                              < CAST(timezone('UTC', received_time) AS DATE)) AS earlier_day,
       max((epoch_us(received_time) - epoch_us(event_time)) / 1e6) AS max_lag_seconds
FROM ev GROUP BY 1
