-- Each log row's json_str payload and partition day.
SELECT log_id, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date, param['json_str'] AS payload FROM suggest_log
