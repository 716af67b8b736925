"""DuckDB SQL equivalents of the :mod:`seaquilt.plans.protected_areas` jobs expressible in SQL."""

from seaquilt.kernels.ellipsoid import ECCENTRICITY_SQUARED
from seaquilt.plans.layers_sql import BOUNDS, SCALE, zone_area

OUTLINES_CTE = """
outline_rings AS (
    SELECT outline_id, ring_no, list({x: lon, y: lat} ORDER BY seq) AS path,
           bool_and(coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false))
               AND count(DISTINCT (lon, lat)) >= 3 AS sound
    FROM (SELECT DISTINCT * FROM outline_vertices)
    GROUP BY ALL),
outlines AS (
    SELECT outline_id, {coords: [list(list_append(path, path[1]))]} AS geom
    FROM outline_rings
    GROUP BY ALL
    HAVING bool_and(sound) AND bool_or(ring_no = 0))"""

MPA_LAYER_MERGE = """
WITH features AS (
    SELECT *, false AS is_point FROM mpa_polygons
    UNION ALL BY NAME SELECT *, true AS is_point FROM mpa_points),
counted AS (
    SELECT wdpaid, count(*) FILTER (NOT is_point) AS n_polygon_features,
           count(*) FILTER (is_point) AS n_point_features
    FROM features GROUP BY ALL)
SELECT wdpaid,
       CASE WHEN n_point_features = 0 THEN 'polygons' WHEN n_polygon_features = 0 THEN 'points'
            ELSE 'both' END AS presence,
       n_polygon_features, n_point_features, name, iso3, iucn_cat, status_yr
FROM features JOIN counted USING (wdpaid)
QUALIFY row_number() OVER (PARTITION BY wdpaid ORDER BY is_point, feature_id) = 1"""

BOUNDARY_RINGS = f"""
WITH polygons AS (
    SELECT feature_id, (generate_subscripts(geom.coords, 1) - 1)::INT AS polygon_no,
           unnest(geom.coords) AS polygon
    FROM mpa_polygons),
rings AS (
    SELECT feature_id, polygon_no, (generate_subscripts(polygon, 1) - 1)::INT AS ring_no,
           unnest(polygon) AS ring
    FROM polygons)
SELECT row_number() OVER (ORDER BY feature_id, polygon_no, ring_no) AS ring_id,
       feature_id, polygon_no, ring_no, count(v)::INT AS n_vertices, {BOUNDS}
FROM (SELECT feature_id, polygon_no, ring_no, unnest(list_append(ring, NULL)) AS v FROM rings)
GROUP BY feature_id, polygon_no, ring_no"""

REPROJECT_EQUAL_AREA = f"""
WITH metres AS (
    SELECT feature_id,
           {{x: 6378137 * {SCALE} * radians(v.x),
             y: 6378137 * {zone_area("sin(radians(v.y))")} / (2 * {SCALE})}} AS v
    FROM (SELECT feature_id, unnest(flatten(flatten(geom.coords))) AS v FROM mpa_polygons))
SELECT feature_id, count(v)::INT AS n_vertices, {BOUNDS}
FROM (SELECT feature_id FROM mpa_polygons) LEFT JOIN metres USING (feature_id)
GROUP BY ALL"""

BUFFER_AREA_AUDIT = f"""
WITH circles AS (
    SELECT *, sqrt(rep_area / pi()) / (cos(radians(centre.y)) * 111.32) AS radius
    FROM (SELECT feature_id, rep_area, unnest(flatten(flatten(geom.coords))) AS centre,
                 generate_subscripts(flatten(flatten(geom.coords)), 1)::INT AS piece
          FROM mpa_points WHERE rep_area > 0)
    WHERE abs(centre.y) + radius < 90),
corners AS (
    SELECT *, radians(radius * cos(step * pi() / 60)) AS east,
           sin(radians(centre.y + radius * sin(step * pi() / 60))) AS sine,
           asin({zone_area("sine")} / {zone_area("1")}) AS b, tan(b / 2) AS t
    FROM (SELECT *, unnest(generate_series(0, 120)) AS step FROM circles)),
edges AS (
    SELECT *, lag(east) OVER ring - east AS turn, lag(t) OVER ring AS t0, lag(b) OVER ring AS b0
    FROM corners
    WINDOW ring AS (PARTITION BY feature_id, piece ORDER BY step)),
-- The excess on the equal-area sphere, and the lens between a short geodesic and its great circle.
swept AS (
    SELECT *, atan2(tan(turn / 2) * (t0 + t), 1 + t0 * t)
              + {ECCENTRICITY_SQUARED} * cos(b0) * cos(b) * turn * (sin(b0) + sin(b))
                * ((b - b0) ** 2 + cos(b0) * cos(b) * turn ** 2) / 48 AS half_excess
    FROM edges)
SELECT feature_id, piece, rep_area, radius,
       6378.137 ** 2 * {zone_area("1")} * sum(half_excess) AS test_area,
       test_area - rep_area AS diff
FROM swept
GROUP BY feature_id, piece, rep_area, radius"""
