WITH raised AS (
    SELECT *, 'PRICE_SPIKE' AS alert_type FROM ticks_in_both_orders WHERE is_price_spike
    UNION ALL SELECT *, 'VOLUME_SPIKE' FROM ticks_in_both_orders WHERE volume_ratio >= 5 - 1e-9
)
SELECT tick_id, alert_type, symbol, event_ts, min(ordering) AS raised_in
FROM raised
GROUP BY ALL
HAVING count(*) = 1
