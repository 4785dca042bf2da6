SELECT p.pulse_id, entry_no, modified, indicator_id, indicator, type, expiration
FROM good_pulse_files p JOIN pulse_entries USING (file_id)
WHERE p.is_current AND lower(author_name) = 'zovaq_labs' AND modified >= '2025-03-01'
  AND type IN ('IPv4', 'IPv6', 'domain', 'hostname', 'email', 'URL', 'URI', 'FileHash-MD5', 'FileHash-SHA1',
               'FileHash-SHA256', 'FileHash-PEHASH', 'FileHash-IMPHASH', 'CIDR', 'FilePath', 'Mutex', 'CVE')
