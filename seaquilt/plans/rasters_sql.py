"""DuckDB SQL equivalents of the :mod:`seaquilt.plans.rasters` jobs."""

from seaquilt.plans.effort_sql import EFFORT_CTE

RASTER_CELLS_CTE = """
raster_cells AS (
    SELECT round(10 * (max(lat) OVER () - lat))::INT AS grid_row,
           round(10 * (lon - min(lon) OVER ()))::INT AS grid_col,
           lat, lon,
           sum(total) AS total_fishing_hours,
           count(total) AS n_months,
           avg(total) AS mean_fishing_hours
    FROM (SELECT lat, lon, month, sum(fishing_hours) AS total
          FROM effort WHERE year = 2016 GROUP BY ALL)
    GROUP BY lat, lon)"""

MONTHLY_MEAN_RASTER = f"""
WITH {EFFORT_CTE}, {RASTER_CELLS_CTE}
SELECT grid_row, grid_col, lat, lon, n_months, mean_fishing_hours FROM raster_cells"""

RASTER_SUMMARY = f"""
WITH {EFFORT_CTE}, {RASTER_CELLS_CTE}
SELECT raster, max(grid_row) + 1 AS nrows, max(grid_col) + 1 AS ncols,
       min(lon) - 0.05 AS xmin, min(lat) - 0.05 AS ymin,
       max(lon) + 0.05 AS xmax, max(lat) + 0.05 AS ymax,
       count(value) AS n_values, min(value) AS minvalue, max(value) AS maxvalue,
       -3.4e38 AS nodatavalue, 'EPSG:4326' AS crs
FROM (SELECT 'total' AS raster, total_fishing_hours AS value, * FROM raster_cells
      UNION ALL SELECT 'monthly_mean', mean_fishing_hours, * FROM raster_cells)
GROUP BY raster"""
