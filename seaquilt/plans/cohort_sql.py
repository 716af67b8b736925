"""DuckDB reference queries for :mod:`seaquilt.plans.cohort`."""

from seaquilt.plans.effort_sql import EFFORT_CTE
from seaquilt.plans.geofence_sql import build_probes_cte

COHORT_CTE = f"""
parcels AS (FROM mpa_polygons WHERE wdpaid = 309888),
box_cells AS (
    SELECT lat_bin / 10 AS lat, lon_bin / 10 AS lon
    FROM (SELECT unnest(generate_series(-70, 0)) AS lat_bin),
         (SELECT unnest(generate_series(-1760, -1690)) AS lon_bin)),
{build_probes_cte("fence_probes", "parcels", "feature_id", cells="box_cells")},
fence AS (SELECT DISTINCT lat, lon FROM fence_probes),
inside_months AS (
    SELECT mmsi, year, month,
           coalesce(sum(fishing_hours), 0) AS total_fishing_hours, count(*) AS n_points
    FROM effort JOIN fence USING (lat, lon)
    GROUP BY ALL),
cohort_years AS (
    SELECT mmsi, year, sum(total_fishing_hours) AS hours, sum(n_points)::BIGINT AS n_points
    FROM inside_months
    WHERE year < 2015 AND mmsi IS NOT NULL
    GROUP BY ALL),
panel AS (
    SELECT mmsi, year, month, coalesce(sum(fishing_hours), 0) AS hours, year >= 2015 AS post,
           mmsi // 1000000 = 529 AS kir, mmsi IN (SELECT mmsi FROM cohort_years) AS in_cohort
    FROM effort
    WHERE mmsi IS NOT NULL
    GROUP BY mmsi, year, month)"""

PRE_POLICY_COHORT = f"WITH {EFFORT_CTE}, {COHORT_CTE} SELECT * FROM cohort_years"

VESSEL_MONTH_PANEL = f"WITH {EFFORT_CTE}, {COHORT_CTE} SELECT * FROM panel"

COHORT_SUMMARY = f"""
WITH {EFFORT_CTE}, {COHORT_CTE}
SELECT (SELECT count(DISTINCT mmsi) FROM inside_months) AS n_vessels,
       count(DISTINCT mmsi) AS n_cohort, count(*) AS n_vessel_years,
       avg(hours) AS mean_hours, stddev_samp(hours) AS sd_hours
FROM cohort_years"""

INSIDE_MONTHLY_SERIES = f"""
WITH {EFFORT_CTE}, {COHORT_CTE}
SELECT make_date(year, month, 1) AS date, month, year >= 2015 AS post,
       unnest(['total_hours', 'mean_hours', 'n_points', 'n_mmsi']) AS variable,
       unnest([sum(total_fishing_hours), avg(total_fishing_hours), sum(n_points), count(*)])
           AS value
FROM inside_months
WHERE mmsi IS NOT NULL
GROUP BY year, month"""

DISPLACED_EFFORT_SHARE = f"""
WITH {EFFORT_CTE}, {COHORT_CTE}
SELECT year, year >= 2015 AS post, coalesce(sum(fishing_hours), 0) AS region_hours,
       coalesce(sum(fishing_hours) FILTER (inside), 0) AS inside_hours,
       inside_hours / nullif(region_hours, 0) AS inside_share
FROM effort LEFT JOIN (SELECT *, true AS inside FROM fence) USING (lat, lon)
WHERE (lon < -145 OR lon > 170) AND lat BETWEEN -15 AND 10
GROUP BY year"""

COHORT_MONTHLY_SERIES = f"""
WITH {EFFORT_CTE}, {COHORT_CTE}
SELECT "sample", make_date(year, month, 1) AS date, month, post,
       unnest(['total_hours', 'mean_hours', 'n_mmsi']) AS variable,
       unnest([sum(hours), avg(hours), count(*)]) AS value
FROM (SELECT 'all' AS "sample", * FROM panel UNION ALL SELECT 'kir', * FROM panel WHERE kir)
WHERE in_cohort
GROUP BY "sample", year, month, post"""

RESIDENT_VESSELS = f"""
WITH {EFFORT_CTE}, {COHORT_CTE},
inside AS (
    SELECT mmsi, sum(total_fishing_hours) AS inside_hours,
           count(*) FILTER (total_fishing_hours > 0) AS n_months
    FROM inside_months WHERE year < 2015 GROUP BY ALL),
anywhere AS (SELECT mmsi, sum(hours) AS total_hours FROM panel WHERE year < 2015 GROUP BY ALL)
SELECT mmsi, inside_hours, total_hours, inside_hours / nullif(total_hours, 0) AS inside_share,
       n_months, n_months >= 3 AS resident
FROM inside JOIN anywhere USING (mmsi)"""

CONTROLS_CTE = """
controls AS (
    SELECT mmsi FROM effort
    WHERE year < 2015 AND (lon < -145 OR lon > 170) AND lat BETWEEN -15 AND 10
    EXCEPT SELECT mmsi FROM inside_months)"""

CONTROL_VESSEL_MATCHING = f"""
WITH {EFFORT_CTE}, {COHORT_CTE}, {CONTROLS_CTE},
records AS (
    SELECT mmsi, geartype, in_cohort, count(*) AS n_months
    FROM panel LEFT JOIN vessels USING (mmsi) GROUP BY ALL)
SELECT t.mmsi, t.geartype, t.n_months, c.mmsi AS control_mmsi, c.n_months AS control_months
FROM records t LEFT JOIN (FROM records JOIN controls USING (mmsi)) c USING (geartype)
WHERE t.in_cohort
QUALIFY row_number() OVER (PARTITION BY t.mmsi ORDER BY abs(t.n_months - c.n_months), c.mmsi) = 1"""

MATCHED_PAIR_EFFECT = f"""
WITH changes AS (
    SELECT mmsi, avg(hours) FILTER (post) - avg(hours) FILTER (NOT post) AS change
    FROM ({VESSEL_MONTH_PANEL}) GROUP BY mmsi HAVING change IS NOT NULL)
SELECT geartype, count(*) AS n_pairs, count(DISTINCT control_mmsi) AS n_controls,
       avg(own.change) AS treated_change, avg(control.change) AS control_change,
       avg(own.change - control.change) AS effect
FROM ({CONTROL_VESSEL_MATCHING})
JOIN changes own USING (mmsi) JOIN changes control ON control.mmsi = control_mmsi
GROUP BY ROLLUP (geartype)
HAVING n_pairs > 0"""
