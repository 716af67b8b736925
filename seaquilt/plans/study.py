"""Study regions, sites and dates, used as default job parameters."""

from __future__ import annotations

from typing import NamedTuple

from seaquilt.functions.grid import WORLD, BoundingBox

FIRST_YEAR = 2012
LAST_YEAR = 2016

GALAPAGOS = BoundingBox(west=-100, east=-80, south=-8, north=8)
MEXICAN_PACIFIC = BoundingBox(west=-120, east=-108, south=15, north=22)
# Longitudes east of 170 and west of -145, excluding both meridians.
CENTRAL_PACIFIC = BoundingBox(west=170.1, east=-145.1, south=-15, north=10)
REGIONS = {
    "galapagos": GALAPAGOS,
    "central_pacific": CENTRAL_PACIFIC,
    "mexican_pacific": MEXICAN_PACIFIC,
}

# The world regions that make up the Americas, spelt as in the country table.
AMERICAS = ("Latin America and Caribbe", "North America")
# Countries on the Latin American Pacific coast, and the bounding box of their waters.
LATIN_AMERICA = (
    "MEX",
    "GTM",
    "SLV",
    "HND",
    "NIC",
    "CRI",
    "PAN",
    "COL",
    "PER",
    "ECU",
    "CHL",
)
LATIN_AMERICAN_SEAS = BoundingBox(west=-118, east=-55, south=-67, north=33)
# Tolerance for simplifying zone geometries in regional analyses.
SIMPLIFY_DEGREES = 0.1
# Countries whose zones are shown on the maps of the central and Mexican Pacific.
PACIFIC_MAP_COUNTRIES = ("KIR", "USA", "TKL", "ASM", "COK", "PYF", "MEX")

# The realm with the largest reserves, the bounding box for its effort, and the reserves' site ids.
PROFILE_REALM = "Eastern Indo-Pacific"
PROFILE_BOX = BoundingBox(west=-180, east=-100, south=-30, north=30)
PROFILE_SITES = (400011, 555624907, 555624172, 555586873, 555543712, 220201)

# Management categories that do not specify a protection level.
UNCATEGORISED = ("Not Applicable", "Not Reported", "Not Assigned")
# Placeholder country code for disputed waters.
NO_COUNTRY = "NA"

# The agreed and the more ambitious protection targets, as fractions of marine area.
PROTECTION_TARGET = 0.1
AMBITIOUS_TARGET = 0.3

# Minimum number of months fished inside a site for a vessel to count as dependent on it.
RESIDENT_MONTHS = 3
# Upper bound on the distance a fishing vessel can travel in one day.
MAX_DAILY_KM = 1000.0


class Closure(NamedTuple):
    """A site closed to fishing from ``year`` on, with the MMSI prefix of its country's vessels.

    Only effort in ``box`` can be inside the site, so a tight box reduces the rows scanned.
    ``region`` is the wider area whose vessels form the comparison group for displaced vessels.
    """

    site: int
    year: int
    local_prefix: str
    box: BoundingBox = WORLD
    region: BoundingBox = WORLD


CLOSURE = Closure(
    site=309888,
    year=2015,
    local_prefix="529",
    box=BoundingBox(west=-176, east=-169, south=-7, north=0),
    region=CENTRAL_PACIFIC,
)
