"""DuckDB equivalents of the :mod:`seaquilt.plans.layers` jobs that can be expressed in SQL."""

_E2 = "(2 / 298.257223563 - 1 / 298.257223563 ** 2)"
SCALE = f"(sqrt(0.5) / sqrt(1 - {_E2} / 2))"
BOUNDS = "min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax"


def zone_area(sine: str) -> str:
    """Return SQL for the area from the equator to a latitude, in units of pi * radius ** 2."""
    log_term = f"ln((1 + sqrt({_E2}) * {sine}) / (1 - sqrt({_E2}) * {sine})) / (2 * sqrt({_E2}))"
    return f"((1 - {_E2}) * ({sine} / (1 - {_E2} * {sine} ** 2) + {log_term}))"


def _newton_step(sine: str) -> str:
    """Return SQL for one Newton step solving for the sine of the latitude with zone area ``q``."""
    return f"{sine} + (q - {zone_area(sine)}) * (1 - {_E2} * {sine} ** 2) ** 2 / (2 * (1 - {_E2}))"


def _catalog_row(table: str) -> str:
    return f"""
SELECT '{table}' AS layer, n_rows, (SELECT count(*) FROM (DESCRIBE {table}))::INT AS n_columns,
       n_empty, n_rings, extent.*
FROM (SELECT count(*) AS n_rows,
             count(*) FILTER (coalesce(len(flatten(flatten(geom.coords))), 0) = 0) AS n_empty,
             coalesce(sum(len(flatten(geom.coords))), 0)::BIGINT AS n_rings
      FROM {table}),
     (SELECT count(*) AS n_vertices, {BOUNDS}
      FROM (SELECT unnest(flatten(flatten(geom.coords))) AS v FROM {table})) AS extent"""


LAYER_CATALOG = " UNION ALL ".join(
    map(
        _catalog_row,
        ["eez", "ecoregions", "mpa_polygons", "mpa_points", "world_countries"],
    )
)

FEATURE_SLICES = """
SELECT slice, (row_number() OVER (PARTITION BY slice ORDER BY feature_id))::INT AS position,
       feature_id, iso_ter1, geoname
FROM (SELECT *, CASE iso_ter1 WHEN 'KIR' THEN 'kir' ELSE 'ecu_per' END AS slice FROM eez)
WHERE iso_ter1 IN ('KIR', 'ECU', 'PER')
QUALIFY CASE slice WHEN 'kir' THEN position <= 2 ELSE position BETWEEN 3 AND 5 END"""

COASTLINE_LAYER = f"""
WITH metres AS (
    SELECT feature_id, v.x, v.y * 2 * {SCALE} / 6378137 AS q, q / {zone_area("1")} AS guess
    FROM (SELECT feature_id, unnest(flatten(flatten(geom.coords))) AS v FROM world_countries)),
rough AS (SELECT *, {_newton_step("guess")} AS near FROM metres),
fine AS (SELECT *, {_newton_step("near")} AS sine FROM rough),
converted AS (
    SELECT feature_id,
           {{x: degrees(x / (6378137 * {SCALE})),
             y: degrees(asin(least(greatest(sine, -1), 1)))}} AS v
    FROM fine)
SELECT feature_id, iso_a3 AS iso3, name, n_polygons, count(v) AS n_vertices, {BOUNDS}
FROM (SELECT * EXCLUDE (geom), coalesce(len(geom.coords), 0)::INT AS n_polygons
      FROM world_countries)
LEFT JOIN converted USING (feature_id)
GROUP BY ALL"""
