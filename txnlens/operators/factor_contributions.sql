-- Share of the unclamped points per factor, over all and over HIGH transactions.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
p AS (SELECT *, CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 0.0
                 WHEN time_since_last_transaction > 180 THEN 35.0 WHEN time_since_last_transaction > 90 THEN 20.0
                 WHEN time_since_last_transaction > 30 THEN 10.0 ELSE 0.0 END AS dp,
            CASE WHEN amount IS NULL OR isnan(amount) THEN 5.0 WHEN amount > 500 THEN 25.0 WHEN amount > 200 THEN 15.0 ELSE 5.0 END AS ap,
            CASE WHEN hour(timestamp) < 6 OR hour(timestamp) > 22 THEN 20.0 ELSE 5.0 END AS tp FROM d),
s AS (SELECT *, least(greatest(dp + ap + tp, 1.0), 99.9) AS score FROM p),
sc AS (SELECT *, CASE WHEN score > 70 THEN 'HIGH' WHEN score > 40 THEN 'MEDIUM' ELSE 'LOW' END AS tier FROM s),
scored AS (SELECT *, CASE tier WHEN 'HIGH' THEN 'BLOCKED' WHEN 'MEDIUM' THEN 'PENDING' ELSE 'APPROVED' END AS decision FROM sc),
l AS (SELECT 'all' AS scope, * FROM scored UNION ALL SELECT 'HIGH', * FROM scored WHERE tier = 'HIGH'),
t AS (SELECT scope, sum(dp) AS dormancy, sum(ap) AS amount, sum(tp) AS time FROM l GROUP BY scope),
scopes AS (SELECT * FROM (VALUES ('all'), ('HIGH')) v(scope)),
f AS (SELECT sc.scope, coalesce(dormancy, 0.0) AS dormancy, coalesce(amount, 0.0) AS amount, coalesce(time, 0.0) AS time FROM scopes sc LEFT JOIN t USING (scope)),
u AS (SELECT scope, 'dormancy' AS factor, dormancy AS points, dormancy + amount + time AS tot FROM f
      UNION ALL SELECT scope, 'amount', amount, dormancy + amount + time FROM f
      UNION ALL SELECT scope, 'time', time, dormancy + amount + time FROM f)
SELECT scope, factor, points, CASE WHEN tot > 0 THEN points * 100.0 / tot ELSE 0.0 END AS share_pct FROM u
