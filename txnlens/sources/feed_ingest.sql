-- Typed feed rows (trimmed, missing tokens as null, ISO-8601 UTC times, numbers, labels, lower-cased categories).
WITH c AS (SELECT CASE WHEN trim(transaction_id) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(transaction_id) END AS transaction_id, CASE WHEN trim(timestamp) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(timestamp) END AS timestamp, CASE WHEN trim(sender_account) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(sender_account) END AS sender_account, CASE WHEN trim(receiver_account) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(receiver_account) END AS receiver_account, CASE WHEN trim(amount) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(amount) END AS amount, CASE WHEN trim(transaction_type) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(transaction_type) END AS transaction_type, CASE WHEN trim(merchant_category) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(merchant_category) END AS merchant_category, CASE WHEN trim(location) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(location) END AS location, CASE WHEN trim(device_used) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(device_used) END AS device_used, CASE WHEN trim(is_fraud) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(is_fraud) END AS is_fraud, CASE WHEN trim(time_since_last_transaction) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(time_since_last_transaction) END AS time_since_last_transaction, CASE WHEN trim(spending_deviation_score) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(spending_deviation_score) END AS spending_deviation_score, CASE WHEN trim(velocity_score) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(velocity_score) END AS velocity_score, CASE WHEN trim(geo_anomaly_score) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(geo_anomaly_score) END AS geo_anomaly_score, CASE WHEN trim(payment_channel) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(payment_channel) END AS payment_channel, CASE WHEN trim(ip_address) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(ip_address) END AS ip_address, CASE WHEN trim(device_hash) IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE trim(device_hash) END AS device_hash, timestamp AS raw_timestamp, amount AS raw_amount FROM txn_feed_text),
p AS (SELECT *,
        CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?Z?')
             THEN TRY_CAST(CASE WHEN length(replace(replace(timestamp, 'Z', ''), 'T', ' ')) = 16
                                THEN replace(replace(timestamp, 'Z', ''), 'T', ' ') || ':00'
                                ELSE replace(replace(timestamp, 'Z', ''), 'T', ' ') END AS TIMESTAMP) END AS ts,
        CASE WHEN lower(is_fraud) IN ('true', '1') THEN true WHEN lower(is_fraud) IN ('false', '0') THEN false END AS label FROM c),
q AS (SELECT *, CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN NOT (amount IS NULL OR regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(amount), '[+-]?inf')) THEN 'bad_amount'
                     WHEN label IS NULL THEN 'bad_label'
                     WHEN NOT ((time_since_last_transaction IS NULL OR regexp_full_match(time_since_last_transaction, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(time_since_last_transaction), '[+-]?inf')) AND (spending_deviation_score IS NULL OR regexp_full_match(spending_deviation_score, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(spending_deviation_score), '[+-]?inf')) AND (geo_anomaly_score IS NULL OR regexp_full_match(geo_anomaly_score, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(geo_anomaly_score), '[+-]?inf'))
                               AND (velocity_score IS NULL OR regexp_full_match(velocity_score, '[+-]?[0-9]+([.]0+)?'))) THEN 'bad_number' END AS reason
      FROM p)
SELECT DISTINCT ON (transaction_id) transaction_id, CAST(ts AS TIMESTAMPTZ) AS timestamp, sender_account, receiver_account, CASE WHEN lower(amount) = '-inf' THEN '-inf'::DOUBLE WHEN lower(amount) IN ('inf', '+inf') THEN 'inf'::DOUBLE WHEN regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(amount AS DOUBLE) END AS amount,
       lower(transaction_type) AS transaction_type, lower(merchant_category) AS merchant_category, lower(location) AS location,
       lower(device_used) AS device_used, label AS is_fraud, CASE WHEN lower(time_since_last_transaction) = '-inf' THEN '-inf'::DOUBLE WHEN lower(time_since_last_transaction) IN ('inf', '+inf') THEN 'inf'::DOUBLE WHEN regexp_full_match(time_since_last_transaction, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(time_since_last_transaction AS DOUBLE) END AS time_since_last_transaction,
       CASE WHEN lower(spending_deviation_score) = '-inf' THEN '-inf'::DOUBLE WHEN lower(spending_deviation_score) IN ('inf', '+inf') THEN 'inf'::DOUBLE WHEN regexp_full_match(spending_deviation_score, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(spending_deviation_score AS DOUBLE) END AS spending_deviation_score,
       TRY_CAST(regexp_replace(velocity_score, '[.]0+$', '') AS BIGINT) AS velocity_score, CASE WHEN lower(geo_anomaly_score) = '-inf' THEN '-inf'::DOUBLE WHEN lower(geo_anomaly_score) IN ('inf', '+inf') THEN 'inf'::DOUBLE WHEN regexp_full_match(geo_anomaly_score, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(geo_anomaly_score AS DOUBLE) END AS geo_anomaly_score,
       lower(payment_channel) AS payment_channel, ip_address, device_hash
FROM q WHERE reason IS NULL
