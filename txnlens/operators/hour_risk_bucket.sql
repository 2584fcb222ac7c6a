-- Fraud rate per part of the UTC day.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT CASE WHEN hour(timestamp) >= 22 OR hour(timestamp) < 6 THEN 'night' WHEN hour(timestamp) < 12 THEN 'morning'
            WHEN hour(timestamp) < 18 THEN 'day' ELSE 'evening' END AS bucket,
       count(*) AS n, count(*) FILTER (WHERE is_fraud) AS n_fraud, count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM d GROUP BY 1
