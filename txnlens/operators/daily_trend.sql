-- The 30 UTC dates ending at the latest date: transactions, caught fraud, false alarms, missed fraud.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
p AS (SELECT *, CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 0.0
                 WHEN time_since_last_transaction > 180 THEN 35.0 WHEN time_since_last_transaction > 90 THEN 20.0
                 WHEN time_since_last_transaction > 30 THEN 10.0 ELSE 0.0 END AS dp,
            CASE WHEN amount IS NULL OR isnan(amount) THEN 5.0 WHEN amount > 500 THEN 25.0 WHEN amount > 200 THEN 15.0 ELSE 5.0 END AS ap,
            CASE WHEN hour(timestamp) < 6 OR hour(timestamp) > 22 THEN 20.0 ELSE 5.0 END AS tp FROM d),
s AS (SELECT *, least(greatest(dp + ap + tp, 1.0), 99.9) AS score FROM p),
sc AS (SELECT *, CASE WHEN score > 70 THEN 'HIGH' WHEN score > 40 THEN 'MEDIUM' ELSE 'LOW' END AS tier FROM s),
scored AS (SELECT *, CASE tier WHEN 'HIGH' THEN 'BLOCKED' WHEN 'MEDIUM' THEN 'PENDING' ELSE 'APPROVED' END AS decision FROM sc)
SELECT CAST(timestamp AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE tier = 'HIGH' AND is_fraud) AS detected, count(*) FILTER (WHERE tier = 'HIGH' AND NOT is_fraud) AS false_positives,
       count(*) FILTER (WHERE tier <> 'HIGH' AND is_fraud) AS missed
FROM scored WHERE CAST(timestamp AS DATE) > (SELECT max(CAST(timestamp AS DATE)) FROM scored) - 30
GROUP BY 1 ORDER BY 1
