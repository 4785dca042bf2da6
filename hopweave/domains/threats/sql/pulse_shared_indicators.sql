SELECT indicator_id, pulse_id, indicator, type, name AS pulse_name,
       count(*) OVER (PARTITION BY indicator_id) AS pulse_count
FROM pulse_links JOIN good_pulse_files USING (pulse_id)
WHERE is_current
QUALIFY pulse_count >= 2
