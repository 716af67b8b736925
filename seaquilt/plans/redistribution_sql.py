"""DuckDB SQL equivalents of the :mod:`seaquilt.plans.redistribution` jobs expressible in SQL."""

from seaquilt.plans.effort_sql import EFFORT_CTE
from seaquilt.plans.fleet_sql import IDENTIFIED_CTE
from seaquilt.plans.geofence_sql import SITE_CELLS_CTE, build_probes_cte
from seaquilt.plans.protected_areas_sql import OUTLINES_CTE

EFFORT_REDISTRIBUTION = f"""
WITH {EFFORT_CTE}, {IDENTIFIED_CTE}, {SITE_CELLS_CTE},
sites AS (
    SELECT wdpaid, min(status_yr) AS start_year FROM mpa_polygons WHERE status_yr > 0
    GROUP BY ALL HAVING start_year BETWEEN 2013 AND 2016),
new_parcels AS (FROM mpa_polygons SEMI JOIN sites USING (wdpaid)),
border_cells AS (
    SELECT lat, unnest([floor(x * 10), ceil(x * 10)]) / 10 AS lon
    FROM (SELECT lat, a.x + (lat - a.y) * (b.x - a.x) / (b.y - a.y) AS x
          FROM site_probes_rows SEMI JOIN new_parcels USING (feature_id) WHERE a.y != b.y)),
{build_probes_cte("border_probes", "new_parcels", "feature_id", "border_cells")},
on_grid AS (SELECT wdpaid FROM new_parcels SEMI JOIN border_probes USING (feature_id)),
rates AS (
    SELECT *, if(year < start_year, fishing_hours / (start_year - 2012), 0) AS earlier,
           if(year < start_year, 0, fishing_hours / (2017 - start_year)) AS later
    FROM (SELECT *, unnest([2013, 2014, 2015, 2016]) AS start_year FROM identified)
    WHERE fishing_hours > 0 AND year BETWEEN 2012 AND 2016),
incumbents AS (
    SELECT mmsi, start_year, sum(earlier) AS earlier, sum(later) AS later
    FROM rates GROUP BY ALL HAVING sum(earlier) > 0),
users AS (
    SELECT wdpaid, mmsi, start_year, sum(earlier) AS earlier, sum(later) AS later
    FROM rates JOIN site_cells USING (lat, lon) JOIN sites USING (wdpaid, start_year)
    GROUP BY ALL HAVING sum(earlier) > 0),
totals AS (
    SELECT wdpaid, start_year, count(mmsi) AS n_vessels,
           coalesce(sum(users.earlier), 0) AS inside_before,
           coalesce(sum(users.later), 0) AS inside_after,
           coalesce(sum(incumbents.earlier), 0) AS total_before,
           coalesce(sum(incumbents.later), 0) AS total_after
    FROM sites
    LEFT JOIN users USING (wdpaid, start_year) LEFT JOIN incumbents USING (mmsi, start_year)
    GROUP BY ALL),
trends AS (SELECT start_year, sum(later) / sum(earlier) AS fleet_trend FROM incumbents GROUP BY ALL)
SELECT *, CASE WHEN wdpaid NOT IN (FROM on_grid) THEN 'too_small'
               WHEN n_vessels = 0 THEN 'unfished'
               WHEN inside_after >= 0.75 * fleet_trend * inside_before THEN 'unchanged'
               WHEN total_after >= 0.75 * fleet_trend * total_before THEN 'redistributed'
               ELSE 'reduced' END AS outcome
FROM totals LEFT JOIN trends USING (start_year)"""

PROPOSED_CLOSURE_EXPOSURE = f"""
WITH {EFFORT_CTE}, {IDENTIFIED_CTE}, {OUTLINES_CTE},
{build_probes_cte("outline_probes", "outlines", "outline_id")},
fishing AS (
    SELECT *, sum(fishing_hours) OVER (PARTITION BY mmsi) AS worldwide
    FROM identified WHERE fishing_hours > 0),
shares AS (
    SELECT outline_id, mmsi, sum(fishing_hours) AS hours, hours / any_value(worldwide) AS share
    FROM fishing JOIN (SELECT DISTINCT outline_id, lat, lon FROM outline_probes) USING (lat, lon)
    GROUP BY outline_id, mmsi)
SELECT outline_id, count(mmsi) AS n_vessels, count(*) FILTER (share >= 0.1) AS n_dependent,
       coalesce(sum(hours) FILTER (share >= 0.1), 0) AS dependent_hours,
       coalesce(avg(share), 0) AS mean_share, coalesce(max(share), 0) AS max_share
FROM outlines LEFT JOIN shares USING (outline_id)
GROUP BY ALL"""
