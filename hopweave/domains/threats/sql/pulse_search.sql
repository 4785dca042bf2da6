SELECT pulse_id, (row_number() OVER (ORDER BY modified DESC NULLS LAST, pulse_id))::INTEGER AS place, name, modified,
       count(*) OVER () AS matches
FROM good_pulse_files
WHERE is_current AND (name ILIKE '%phishing%' OR description ILIKE '%phishing%')
QUALIFY place <= 25
