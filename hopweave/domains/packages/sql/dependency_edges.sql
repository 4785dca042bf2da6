-- Each row's distinct dependencies on known packages.
SELECT DISTINCT * FROM (SELECT package_name AS src, unnest(dependencies) AS dst FROM packages)
WHERE dst IN (SELECT package_name FROM packages WHERE kind = 'package')
