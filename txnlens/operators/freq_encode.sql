-- How often each identifier occurs among distinct transactions; null counts as 1.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT transaction_id,
       CASE WHEN sender_account IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY sender_account) END AS sender_account_freq,
       CASE WHEN receiver_account IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY receiver_account) END AS receiver_account_freq,
       CASE WHEN device_hash IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY device_hash) END AS device_hash_freq,
       CASE WHEN ip_address IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY ip_address) END AS ip_freq
FROM d
