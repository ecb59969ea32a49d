SELECT symbol, count(*) AS return_count,
       sqrt(var_pop(log_return) * 252 * 6.5 * 360) AS volatility,
       avg(log_return) * 252 * 6.5 * 360 + volatility * volatility / 2 AS drift
FROM bar_returns
GROUP BY symbol
HAVING count(*) >= 20
