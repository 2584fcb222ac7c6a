-- Addresses and device fingerprints used by at least three sending accounts.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
l AS (SELECT 'ip' AS kind, ip_address AS value, sender_account, is_fraud FROM d
      UNION ALL SELECT 'device', device_hash, sender_account, is_fraud FROM d)
SELECT kind, value, count(DISTINCT sender_account) AS n_senders, count(*) AS n_tx, count(*) FILTER (WHERE is_fraud) AS n_fraud
FROM l WHERE value IS NOT NULL GROUP BY kind, value HAVING count(DISTINCT sender_account) >= 3
