SELECT file_id, subject, doc ->> 'type' AS type,
       doc ->> '$.plugins.avg.detection' AS plugins_avg_detection,
       doc ->> '$.plugins.clamav.detection' AS plugins_clamav_detection,
       doc ->> '$.plugins.avast.detection' AS plugins_avast_detection,
       doc ->> '$.plugins.microsoft.detection' AS plugins_microsoft_detection,
       doc ->> '$.plugins.symantec.detection' AS plugins_symantec_detection,
       doc ->> '$.plugins.kaspersky.detection' AS plugins_kaspersky_detection,
       CASE json_type(doc, '$.validation') WHEN 'ARRAY' THEN doc ->> 'validation' END AS validation,
       CASE json_type(doc, '$.pulse_info.pulses') WHEN 'ARRAY' THEN doc ->> '$.pulse_info.pulses' END
           AS pulse_info_pulses,
       CASE json_type(doc, '$.url_list') WHEN 'ARRAY' THEN doc ->> 'url_list' END AS url_list,
       CASE json_type(doc, '$.rules') WHEN 'ARRAY' THEN doc ->> 'rules' END AS rules
FROM readable_downloads
WHERE kind = 'detail'
