WITH /*include window_log_latest_core*/
SELECT * FROM latest_windows
