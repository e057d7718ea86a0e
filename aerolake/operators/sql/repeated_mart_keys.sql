-- Mart keys with no NULL member stored more than once.
SELECT location_id, parameter, make_timestamp(epoch_us(last_updated)) AS last_updated, count(*) AS n_rows
FROM mart_readings
WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND last_updated IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
