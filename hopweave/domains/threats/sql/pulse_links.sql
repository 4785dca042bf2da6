-- Each pulse and indicator that were ever linked, with the indicator's last entry in any file.
SELECT * FROM (SELECT DISTINCT indicator_id, pulse_id FROM pulse_entries)
JOIN (
    SELECT indicator_id, indicator, type, is_active FROM pulse_entries
    QUALIFY row_number() OVER (PARTITION BY indicator_id ORDER BY file_id DESC, entry_no DESC) = 1
) USING (indicator_id)
