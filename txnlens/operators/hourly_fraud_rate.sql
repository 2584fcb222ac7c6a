-- Fraud rate per UTC hour and its lift over the overall rate.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
h AS (SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS n_fraud FROM d GROUP BY 1)
SELECT hour, n, n_fraud, n_fraud * 1.0 / n AS fraud_rate, hour IN (0, 1, 2, 3, 4, 5, 22, 23) AS is_high_risk_hour,
       CASE WHEN sum(n_fraud) OVER () > 0 THEN (n_fraud * 1.0 / n) / (sum(n_fraud) OVER () * 1.0 / sum(n) OVER ()) END AS lift
FROM h ORDER BY hour
