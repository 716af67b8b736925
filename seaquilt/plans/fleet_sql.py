"""DuckDB SQL equivalents of the :mod:`seaquilt.plans.fleet` jobs."""

from seaquilt.plans.effort_sql import EFFORT_CTE

IDENTIFIED_CTE = "identified AS (FROM effort WHERE mmsi IS NOT NULL)"

SHARED_VESSEL_IDS = f"""
WITH {EFFORT_CTE},
places AS (
    SELECT mmsi, date, cos(radians(lat)) * cos(radians(lon)) AS x,
           cos(radians(lat)) * sin(radians(lon)) AS y, sin(radians(lat)) AS z
    FROM effort WHERE mmsi IS NOT NULL),
days AS (
    SELECT mmsi, date, 6371 * greatest(max(x) - min(x), max(y) - min(y), max(z) - min(z)) AS km
    FROM places GROUP BY ALL)
SELECT mmsi, count(*) AS n_days, count(*) FILTER (km > 1000) AS n_split_days,
       2 * n_split_days > n_days AS shared
FROM days
GROUP BY mmsi
HAVING n_split_days > 0"""

FLEET_TURNOVER = f"""
WITH {EFFORT_CTE},
yearly AS (
    SELECT coalesce(mmsi, 0) AS id, year, coalesce(sum(fishing_hours), 0) AS now
    FROM effort GROUP BY ALL),
paired AS (
    SELECT *, CASE WHEN id = 0 THEN 'unidentified' WHEN was IS NULL THEN 'entered'
                   WHEN now IS NULL THEN 'left' ELSE 'stayed' END AS status
    FROM yearly
    FULL JOIN (SELECT id, year + 1 AS year, now AS was FROM yearly) USING (id, year))
SELECT year, status, count(nullif(id, 0)) AS n_vessels, coalesce(sum(was), 0) AS previous_hours,
       coalesce(sum(now), 0) AS hours, hours - previous_hours AS change
FROM paired
WHERE year BETWEEN 2013 AND 2016
GROUP BY year, status"""

TRIP_GAP_SENSITIVITY = f"""
WITH {EFFORT_CTE}, {IDENTIFIED_CTE},
days AS (
    SELECT mmsi, date - lag(date) OVER (PARTITION BY mmsi ORDER BY date) AS gap
    FROM (SELECT DISTINCT mmsi, date FROM identified WHERE fishing_hours > 0)),
trials AS (
    SELECT coalesce(geartype, 'unknown') AS geartype, gap,
           unnest(generate_series(1, 14))::INT AS max_gap_days
    FROM days LEFT JOIN vessels USING (mmsi))
SELECT geartype, max_gap_days, count(*) FILTER (gap IS NULL OR gap > max_gap_days) AS n_trips,
       count(*) / n_trips AS days_per_trip
FROM trials
GROUP BY geartype, max_gap_days"""
