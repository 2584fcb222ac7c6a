-- Fraud count, share of all fraud and fraud rate per merchant category.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT merchant_category, count(*) FILTER (WHERE is_fraud) AS n_fraud,
       count(*) FILTER (WHERE is_fraud) * 100.0 / sum(count(*) FILTER (WHERE is_fraud)) OVER () AS share_pct,
       count(*) FILTER (WHERE is_fraud) * 1.0 / count(*) AS fraud_rate
FROM d GROUP BY merchant_category HAVING count(*) FILTER (WHERE is_fraud) > 0
