-- The shortest leg from one location to another, in thousandths.
SELECT from_location_id AS src, to_location_id AS dst, min(TRY_CAST(round(distance * 1000) AS BIGINT)) AS toll
FROM known_legs
WHERE distance >= 0 AND src != dst
GROUP BY ALL
HAVING toll IS NOT NULL
