"""DuckDB equivalents of the :mod:`seaquilt.plans.zones` jobs that can be expressed in SQL."""

from seaquilt.plans.effort_sql import EFFORT_CTE, YEARLY_MEANS_CTE
from seaquilt.plans.geofence_sql import ECOREGION_PROBES_CTE, WATER_CELLS_CTE

# The same probe point must lie in both geometries, which excludes cells where they only touch.
ZONE_CELLS_CTE = f"""{WATER_CELLS_CTE}, {ECOREGION_PROBES_CTE},
zone_cells AS (
    SELECT DISTINCT iso3, ecoregion, lat, lon
    FROM water_probes JOIN ecoregion_probes USING (lat, lon, probe))"""

POINT_IN_POLYGON_JOIN = f"""
WITH {EFFORT_CTE}, {YEARLY_MEANS_CTE}, {ZONE_CELLS_CTE}
SELECT lat, lon, iso3, ecoregion, realm, province, mean_fishing_hours
FROM yearly_means JOIN zone_cells USING (lat, lon) JOIN ecoregions USING (ecoregion)
WHERE mean_fishing_hours > 0"""
