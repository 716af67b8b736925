"""DuckDB SQL equivalents of the :mod:`seaquilt.plans.geofence` jobs."""

from seaquilt.plans.effort_sql import EFFORT_CTE
from seaquilt.plans.protected_areas_sql import OUTLINES_CTE


def build_probes_cte(name: str, table: str, key: str, cells: str = "effort") -> str:
    """Build point-in-polygon CTEs for 16 probe points at tiny offsets around each cell centre.

    A feature of ``table`` covers a centre, boundary included, if any probe is inside it by the
    even-odd rule. This can miss a centre exactly on a vertex with an angle under 22 degrees.
    """
    return f"""
{name}_edges AS (
    SELECT {key}, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b, west
    FROM (SELECT {key}, ring, list_min([v.x FOR v IN ring]) AS west
          FROM (SELECT {key}, unnest(flatten(geom.coords)) AS ring FROM {table}))),
{name}_rows AS (
    SELECT *, unnest(generate_series(ceil(least(a.y, b.y) * 10 - 1e-6)::INT,
                                     floor(greatest(a.y, b.y) * 10 + 1e-6)::INT)) / 10 AS lat
    FROM {name}_edges),
{name} AS MATERIALIZED (
    SELECT {key}, lat, lon, probe
    FROM (SELECT *, unnest(range(16)) AS probe,
                 lon + 1e-10 * cos((probe + 0.3) * pi() / 8) AS x,
                 lat + 1e-10 * sin((probe + 0.3) * pi() / 8) AS y
          FROM {name}_rows JOIN (SELECT DISTINCT lat, lon FROM {cells}) USING (lat)
          WHERE lon BETWEEN west - 1e-6 AND greatest(a.x, b.x) + 1e-6)
    WHERE (a.y > y) != (b.y > y) AND x < a.x + (y - a.y) * (b.x - a.x) / (b.y - a.y)
    GROUP BY ALL
    HAVING count(*) % 2 = 1)"""


SITE_CELLS_CTE = f"""{build_probes_cte("site_probes", "mpa_polygons", "feature_id")},
site_cells AS (
    SELECT wdpaid, lat, lon, min(status_yr) FILTER (status_yr > 0) AS since
    FROM site_probes JOIN mpa_polygons USING (feature_id)
    GROUP BY ALL)"""

WATER_CELLS_CTE = f"""{build_probes_cte("eez_probes", "eez", "feature_id")},
water_probes AS (
    SELECT coalesce(iso_ter1, 'NA') AS iso3, lat, lon, probe
    FROM eez_probes JOIN eez USING (feature_id)),
water_cells AS (SELECT DISTINCT iso3, lat, lon FROM water_probes)"""

ECOREGION_PROBES_CTE = build_probes_cte("ecoregion_probes", "ecoregions", "ecoregion")

ALL_MPA_VESSEL_MONTHS = f"""
WITH {EFFORT_CTE}, {SITE_CELLS_CTE}
SELECT wdpaid, mmsi, year, month,
       coalesce(sum(fishing_hours), 0) AS total_fishing_hours, count(*) AS n_points
FROM effort JOIN site_cells USING (lat, lon)
WHERE mmsi IS NOT NULL
GROUP BY ALL"""

MPA_BEFORE_AFTER = f"""
WITH {EFFORT_CTE}, {SITE_CELLS_CTE},
sites AS (SELECT wdpaid, min(status_yr) AS start_year FROM mpa_polygons
          WHERE status_yr > 0 GROUP BY ALL),
inside AS (FROM effort JOIN site_cells USING (lat, lon) WHERE year BETWEEN 2012 AND 2016)
SELECT wdpaid, start_year,
       coalesce(sum(fishing_hours) FILTER (year < start_year), 0) / (start_year - 2012)
           AS before_hours,
       coalesce(sum(fishing_hours) FILTER (year >= start_year), 0) / (2017 - start_year)
           AS after_hours,
       after_hours / nullif(before_hours, 0) AS ratio
FROM sites LEFT JOIN inside USING (wdpaid)
WHERE start_year BETWEEN 2013 AND 2016
GROUP BY wdpaid, start_year"""

PROPOSED_CLOSURE_IMPACT = f"""
WITH {EFFORT_CTE}, {OUTLINES_CTE}, {build_probes_cte("outline_probes", "outlines", "outline_id")},
inside AS (
    FROM effort JOIN (SELECT DISTINCT outline_id, lat, lon FROM outline_probes) USING (lat, lon)
    WHERE fishing_hours > 0)
SELECT outline_id, coalesce(sum(fishing_hours), 0) AS hours,
       count(DISTINCT (lat, lon)) FILTER (lat IS NOT NULL) AS n_cells,
       count(DISTINCT mmsi) AS n_vessels
FROM outlines LEFT JOIN inside USING (outline_id)
GROUP BY ALL"""

ECOREGION_EFFORT_SERIES = f"""
WITH {EFFORT_CTE}, {SITE_CELLS_CTE}, {ECOREGION_PROBES_CTE}
SELECT ecoregion, year, coalesce(sum(fishing_hours), 0) AS hours,
       coalesce(sum(fishing_hours) FILTER (since <= year), 0) AS protected_hours,
       count(DISTINCT mmsi) AS n_vessels
FROM effort
JOIN (SELECT DISTINCT ecoregion, lat, lon FROM ecoregion_probes) USING (lat, lon)
LEFT JOIN (SELECT lat, lon, min(since) AS since FROM site_cells GROUP BY ALL) USING (lat, lon)
GROUP BY ALL"""

FLEET_EFFORT_BY_EEZ = f"""
WITH {EFFORT_CTE}, {WATER_CELLS_CTE}
SELECT iso3, year, coalesce(flag, 'unknown') AS flag, coalesce(geartype, 'unknown') AS geartype,
       sum(fishing_hours) AS hours, count(DISTINCT mmsi) AS n_vessels
FROM effort JOIN water_cells USING (lat, lon) LEFT JOIN vessels USING (mmsi)
WHERE fishing_hours > 0
GROUP BY ALL"""

HIGH_SEAS_EFFORT_SHARE = f"""
WITH {EFFORT_CTE}, {WATER_CELLS_CTE}
SELECT year,
       coalesce(sum(fishing_hours) FILTER (claimed), 0) AS eez_hours,
       coalesce(sum(fishing_hours) FILTER (claimed IS NULL), 0) AS high_seas_hours,
       100 * high_seas_hours / nullif(sum(fishing_hours), 0) AS effort_percent,
       any_value(high_seas_percent) AS catch_percent
FROM effort
LEFT JOIN (SELECT DISTINCT lat, lon, true AS claimed FROM water_cells) USING (lat, lon)
LEFT JOIN catch_shares USING (year)
GROUP BY year"""

CATCH_SHARE_SERIES = """
SELECT year, 'High-seas' AS source, 1 AS source_order, #3 AS percent FROM catch_shares
UNION ALL SELECT year, 'EEZ', 2, #2 FROM catch_shares"""
