SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_windows,
       if(min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return),
          corr(a.log_return, b.log_return), NULL) AS correlation
FROM bar_returns a
JOIN bar_returns b ON a.bar = b.bar AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 12
