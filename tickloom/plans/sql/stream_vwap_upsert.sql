SELECT * FROM vwap_windows
