SELECT pulse_id, (row_number() OVER (ORDER BY indicators DESC, pulse_id))::INTEGER AS place, name, description,
       indicators AS indicator_count, count(*) OVER () AS all_pulses, max(indicators) OVER () AS max_count
FROM pulse_import
QUALIFY place <= 10
