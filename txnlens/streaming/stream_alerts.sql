-- Counts per tier and UTC hour; with the log read in one micro-batch no row is late.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT *, least(greatest(CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 0.0
                 WHEN time_since_last_transaction > 180 THEN 35.0 WHEN time_since_last_transaction > 90 THEN 20.0
                 WHEN time_since_last_transaction > 30 THEN 10.0 ELSE 0.0 END
          + CASE WHEN amount IS NULL OR isnan(amount) THEN 5.0 WHEN amount > 500 THEN 25.0 WHEN amount > 200 THEN 15.0 ELSE 5.0 END
          + CASE WHEN hour(timestamp) < 6 OR hour(timestamp) > 22 THEN 20.0 ELSE 5.0 END, 1.0), 99.9) AS score FROM d),
sc AS (SELECT *, CASE WHEN score > 70 THEN 'HIGH' WHEN score > 40 THEN 'MEDIUM' ELSE 'LOW' END AS tier FROM s)
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR AS window_end,
       tier, count(*) AS n FROM sc GROUP BY ALL
