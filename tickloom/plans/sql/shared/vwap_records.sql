SELECT *, instant_field(window_start) AS window_start,
       integer_field(total_volume) AS total_volume, integer_field(tick_count) AS tick_count
FROM result_records
WHERE topic = 'vwap-ticks' AND is_valid
