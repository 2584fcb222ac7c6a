-- Range of identifier frequencies over distinct transactions; a missing identifier has frequency 1.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
c AS (SELECT 'sender_account' AS column_name, sender_account AS value, count(*) AS n FROM d GROUP BY sender_account UNION ALL SELECT 'receiver_account' AS column_name, receiver_account AS value, count(*) AS n FROM d GROUP BY receiver_account UNION ALL SELECT 'device_hash' AS column_name, device_hash AS value, count(*) AS n FROM d GROUP BY device_hash UNION ALL SELECT 'ip_address' AS column_name, ip_address AS value, count(*) AS n FROM d GROUP BY ip_address)
SELECT column_name, count(value) AS n_values, min(CASE WHEN value IS NULL THEN 1 ELSE n END) AS min_freq,
       max(CASE WHEN value IS NULL THEN 1 ELSE n END) AS max_freq
FROM c GROUP BY column_name
