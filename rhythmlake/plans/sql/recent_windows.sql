WITH /*include recent_windows_core*/
SELECT * FROM recent_windows
