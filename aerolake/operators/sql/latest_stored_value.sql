-- Latest stored mart value per station and parameter.
WITH mart AS (
    SELECT run_date, location_id, location_name, city, country, parameter, value, unit,
           make_timestamp(epoch_us(last_updated)) AS last_updated, reading_date
    FROM mart_readings
), clean AS (
    SELECT * FROM mart
    WHERE location_id IS NOT NULL AND parameter IS NOT NULL AND last_updated IS NOT NULL
), top AS (
    SELECT *, count(*) OVER (PARTITION BY location_id, parameter, last_updated) AS n_latest
    FROM clean
    QUALIFY last_updated = max(last_updated) OVER (PARTITION BY location_id, parameter)
)
SELECT location_id, parameter, last_updated, value, run_date, n_latest
FROM top
QUALIFY row_number() OVER (PARTITION BY location_id, parameter
                           ORDER BY run_date DESC, value DESC NULLS LAST) = 1
