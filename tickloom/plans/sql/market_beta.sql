WITH observed AS (
    SELECT a.symbol, a.log_return AS own, avg(b.log_return) AS market
    FROM bar_returns a JOIN bar_returns b ON a.bar = b.bar AND a.symbol <> b.symbol
    GROUP BY a.symbol, a.bar, a.log_return
)
SELECT symbol, count(*) AS observations,
       if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market) ** 2, NULL) AS r_squared
FROM observed
GROUP BY symbol
HAVING count(*) >= 20
