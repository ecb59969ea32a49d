SELECT b.symbol, b.bar, ln(b.close_units / a.close_units) AS log_return
FROM closing_bars a
JOIN closing_bars b ON b.symbol = a.symbol AND b.bar = a.bar + 1
WHERE abs(b.close_units - a.close_units) * 50 < a.close_units
