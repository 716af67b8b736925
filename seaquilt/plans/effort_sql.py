"""DuckDB SQL equivalents of the :mod:`seaquilt.plans.effort` jobs, plus shared effort CTEs.

Names that end in ``_CTE`` are lists of common table expressions, to be placed after ``WITH``.
"""

_DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _number(column: str) -> str:
    text = f"trim({column})"
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL}') THEN try_cast({text} AS DOUBLE) END"


EFFORT_CTE = f"""
numbers AS (
    SELECT CASE WHEN regexp_full_match(trim(date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(trim(date) AS DATE) END AS date,
           {_number("lat_bin")} AS lat_bin,
           {_number("lon_bin")} AS lon_bin,
           {_number("mmsi")} AS id,
           {_number("fishing_hours")} AS hours,
           source_file
    FROM effort_raw),
effort AS MATERIALIZED (
    SELECT date, year(date)::INT AS year, month(date)::INT AS month,
           lat_bin::INT / 10 AS lat, lon_bin::INT / 10 AS lon,
           CASE WHEN id = floor(id) AND id BETWEEN 1 AND 999999999 THEN id::BIGINT END AS mmsi,
           CASE WHEN hours >= 0 AND isfinite(hours) THEN hours END AS fishing_hours,
           source_file
    FROM numbers
    WHERE year(date) >= 1
      AND lat_bin = floor(lat_bin) AND lat_bin BETWEEN -900 AND 900
      AND lon_bin = floor(lon_bin) AND lon_bin BETWEEN -1800 AND 1799)"""

YEARLY_MEANS_CTE = """
yearly_means AS (
    SELECT lat, lon, count(total) AS n_years, avg(total) AS mean_fishing_hours
    FROM (SELECT lat, lon, sum(fishing_hours) AS total FROM effort GROUP BY lat, lon, year)
    GROUP BY lat, lon)"""

MONTHLY_GRIDS_CTE = """
monthly AS (
    SELECT year, month, lat, lon, sum(fishing_hours) AS total_fishing_hours
    FROM effort GROUP BY ALL),
galapagos AS (FROM monthly WHERE lon BETWEEN -100 AND -80 AND lat BETWEEN -8 AND 8),
central_pacific AS (FROM monthly WHERE (lon < -145 OR lon > 170) AND lat BETWEEN -15 AND 10),
mexican_pacific AS (FROM monthly WHERE lon BETWEEN -120 AND -108 AND lat BETWEEN 15 AND 22)"""

EFFORT_QUALITY_REPORT = f"""
WITH {EFFORT_CTE},
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY date, lat, lon, mmsi, fishing_hours ORDER BY source_file) AS copy
    FROM effort),
files AS (SELECT source_file, count(*) AS n_rows FROM effort_raw GROUP BY ALL)
SELECT source_file, n_rows,
       n_rows - count(copy) AS n_unusable,
       count(copy) - count(mmsi) AS n_no_mmsi,
       count(copy) - count(fishing_hours) AS n_no_hours,
       count(*) FILTER (date < try_cast(source_file[:10] AS DATE)) AS n_late,
       count(*) FILTER (copy > 1) AS n_repeats
FROM files LEFT JOIN copies USING (source_file)
GROUP BY source_file, n_rows"""

PERIOD_GRIDS = f"""
WITH {EFFORT_CTE}, {MONTHLY_GRIDS_CTE},
fished AS (SELECT *, (month + 2) // 3 AS quarter FROM galapagos WHERE total_fishing_hours > 0)
SELECT CASE WHEN year IS NULL THEN 'total' WHEN quarter IS NULL THEN 'year' ELSE 'quarter' END
           AS grain,
       coalesce(year || '-Q' || quarter, year::VARCHAR, 'all') AS period,
       lat, lon,
       sum(total_fishing_hours) AS hours,
       round(log10(sum(total_fishing_hours)), 6) AS log10_hours
FROM fished
GROUP BY lat, lon, ROLLUP (year, quarter)"""

MONTHLY_CALENDAR_SERIES = f"""
WITH {EFFORT_CTE}, {MONTHLY_GRIDS_CTE}
SELECT date, strftime(date, '%b') AS month_t, quarter(date)::INT AS quarter,
       sum(total_fishing_hours) AS hours, count(*) AS n_cells
FROM (SELECT *, make_date(year, month, 1) AS date FROM galapagos WHERE total_fishing_hours > 0)
GROUP BY date"""

YEARLY_FRAMES = f"""
WITH {EFFORT_CTE}, {MONTHLY_GRIDS_CTE}
SELECT region, year, lat, lon, sum(total_fishing_hours) AS total_fishing_hours
FROM (SELECT 'central_pacific' AS region, * FROM central_pacific WHERE lon < 0
      UNION ALL SELECT 'mexican_pacific', * FROM mexican_pacific)
WHERE total_fishing_hours > 0
GROUP BY ALL"""
