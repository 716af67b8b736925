"""DuckDB SQL equivalent of the one :mod:`seaquilt.plans.distributions` job expressible in SQL."""

from seaquilt.plans.protected_areas_sql import BUFFER_AREA_AUDIT

AREA_DENSITY = f"""
WITH areas AS MATERIALIZED (
    SELECT unnest(['rep_area', 'test_area']) AS variable, unnest([rep_area, test_area]) AS value
    FROM ({BUFFER_AREA_AUDIT})),
curves AS (
    SELECT variable, unnest(range(512))::INT AS point_no,
           0.9 * count(*) ** -0.2 * least(
               stddev_samp(value),
               nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0) / 1.34
           ) AS bandwidth
    FROM areas
    GROUP BY variable
    HAVING min(value) < max(value)),
steps AS (
    SELECT *, (SELECT min(value) FROM areas)
              + point_no * (SELECT max(value) - min(value) FROM areas) / 511 AS x
    FROM curves),
densities AS (
    SELECT variable, point_no, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS exact
    FROM steps JOIN areas USING (variable)
    GROUP BY variable, point_no, x, bandwidth)
SELECT variable, point_no, x, CASE WHEN exact < 1e-12 THEN 0 ELSE exact END AS density, bandwidth
FROM densities"""
