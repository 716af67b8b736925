"""DuckDB SQL equivalents of jobs in :mod:`seaquilt.plans.movement`."""

from seaquilt.plans.cohort_sql import COHORT_CTE
from seaquilt.plans.effort_sql import EFFORT_CTE
from seaquilt.plans.geofence_sql import WATER_CELLS_CTE

_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2)))"""

VESSEL_TRIPS = f"""
WITH {EFFORT_CTE},
fishing AS (FROM effort WHERE mmsi IS NOT NULL AND fishing_hours > 0),
days AS (
    SELECT mmsi, date, date - lag(date) OVER (PARTITION BY mmsi ORDER BY date) AS gap
    FROM (SELECT DISTINCT mmsi, date FROM fishing)),
numbered AS (
    SELECT mmsi, date,
           (1 + count(*) FILTER (gap > 3) OVER (PARTITION BY mmsi ORDER BY date))::INT AS trip_no
    FROM days)
SELECT mmsi, trip_no, min(date) AS start_date, max(date) AS end_date,
       count(DISTINCT date) AS n_days, count(DISTINCT (lat, lon)) AS n_cells,
       sum(fishing_hours) AS hours
FROM fishing JOIN numbered USING (mmsi, date)
GROUP BY ALL"""

VESSEL_DISTANCE_MONTHLY = f"""
WITH {EFFORT_CTE},
days AS (
    SELECT mmsi, date, sum(cos(radians(lat)) * cos(radians(lon))) AS x,
           sum(cos(radians(lat)) * sin(radians(lon))) AS y, sum(sin(radians(lat))) AS z
    FROM (SELECT DISTINCT mmsi, date, lat, lon FROM effort WHERE mmsi IS NOT NULL)
    GROUP BY ALL),
positions AS (
    SELECT mmsi, date, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon
    FROM days WHERE sqrt(x * x + y * y + z * z) >= 1e-9),
moves AS (
    SELECT b.mmsi, b.date, {_HAVERSINE_KM} AS km
    FROM positions a JOIN positions b ON a.mmsi = b.mmsi AND a.date + 1 = b.date)
SELECT mmsi, year(date)::INT AS year, month(date)::INT AS month, count(*) AS n_days,
       count(km) AS n_moves, round(coalesce(sum(km), 0), 3) AS distance_km
FROM days LEFT JOIN moves USING (mmsi, date)
GROUP BY ALL"""

EFFORT_DISPLACEMENT = f"""
WITH {EFFORT_CTE}, {COHORT_CTE}, {WATER_CELLS_CTE},
placed AS (
    SELECT coalesce(closed, country, 'high_seas') AS place, year >= 2015 AS post, *
    FROM effort
    LEFT JOIN (SELECT *, 'fence' AS closed FROM fence) USING (lat, lon)
    LEFT JOIN (SELECT lat, lon, min(iso3) AS country FROM water_cells GROUP BY ALL) USING (lat, lon)
    WHERE fishing_hours > 0 AND mmsi IN (SELECT mmsi FROM cohort_years))
SELECT place, post, sum(fishing_hours) AS hours, count(DISTINCT mmsi) AS n_vessels,
       hours / sum(hours) OVER (PARTITION BY post) AS share
FROM placed
GROUP BY place, post"""

EFFORT_BY_DISTANCE_BAND = f"""
WITH {EFFORT_CTE}, {COHORT_CTE},
distances AS (
    SELECT a.lat, a.lon, min({_HAVERSINE_KM}) AS km
    FROM (SELECT DISTINCT lat, lon FROM effort WHERE abs(lon) > 160) a
    JOIN fence b ON b.lat BETWEEN a.lat - 5 AND a.lat + 5
    GROUP BY ALL)
SELECT year, (CASE WHEN km <= 500 THEN 50 * ceil(km / 50) ELSE -1 END)::INT AS band_km,
       coalesce(sum(fishing_hours), 0) AS hours, count(DISTINCT mmsi) AS n_vessels
FROM effort LEFT JOIN distances USING (lat, lon)
WHERE EXISTS (FROM fence)
GROUP BY ALL"""
