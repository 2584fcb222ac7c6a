-- Activity profile of each sending account over distinct transactions.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT sender_account, count(*) AS n_tx, sum(amount) FILTER (WHERE isfinite(amount)) AS total_amount,
       avg(amount) FILTER (WHERE isfinite(amount)) AS mean_amount, count(*) FILTER (WHERE is_fraud) AS n_fraud,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(DISTINCT receiver_account) AS n_receivers,
       count(DISTINCT device_hash) AS n_devices, count(DISTINCT ip_address) AS n_ips,
       count(*) FILTER (WHERE time_since_last_transaction IS NULL OR isnan(time_since_last_transaction)) AS n_first
FROM d GROUP BY sender_account
