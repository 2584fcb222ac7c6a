-- One row per transaction id with its 18 columns, NaN amounts stored as null.
SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount)
FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
