"""Test the zone jobs on the sample tables against brute-force spatial overlays."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from seaquilt.plans import (
    attribution,
    coverage,
    masterdata,
    protected_areas,
    study,
    zones,
)
from seaquilt.plans.effort_sql import EFFORT_CTE, YEARLY_MEANS_CTE
from seaquilt.plans.geofence_sql import ECOREGION_PROBES_CTE
from seaquilt.plans.zones_sql import POINT_IN_POLYGON_JOIN
from tests import brute_force
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    polygon,
    read_rows,
    to_pandas,
)

ZONE_KEYS = ["iso3", "ecoregion"]
PIECE_KEYS = ["source", "feature_id", "piece"]
AREA = "eez_ecoregion_area"
TOLERANCES = {"rtol": 1e-6, "atol": 1e-6}


def union_shapes_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] or "NA"].append(brute_force.edges_of(row["geom"]))
    return {name: [brute_force.union(shapes)] for name, shapes in groups.items()}


def cut(waters, regions, columns):
    areas = (
        (a, b, brute_force.km2(waters[a], regions[b])) for a in waters for b in regions
    )
    return pd.DataFrame([row for row in areas if row[2] > 1e-6], columns=columns)


def overlay_footprints(footprints, zone_table, waters, regions):
    rows = []
    bboxes = np.array([brute_force.bounds(edges) for edges in footprints["edges"]])
    for iso3, ecoregion in zone_table[ZONE_KEYS].values:
        layers = waters[iso3], regions[ecoregion]
        zone_bbox = brute_force.intersect_boxes(
            *(brute_force.bounds(np.vstack(layer)) for layer in layers)
        )
        bbox_mask = (
            (bboxes[:, :2] <= zone_bbox[2:]) & (bboxes[:, 2:] >= zone_bbox[:2])
        ).all(axis=1)
        for index, edges in footprints["edges"][bbox_mask].items():
            rows.append((index, iso3, ecoregion, brute_force.km2([edges], *layers)))
    parts = pd.DataFrame(rows, columns=["footprint", *ZONE_KEYS, "cropped_mpa_area"])
    parts = parts.query("cropped_mpa_area > 1e-6")
    return parts.join(footprints.rename(columns={"iso3": "owner"}), on="footprint")


def master(zone_table, cells, parts, ecoregions):
    df = zone_table.merge(pd.DataFrame(ecoregions)[["ecoregion", "realm", "province"]])
    df["eez_ecoregion"] = df["iso3"] + "_" + df["ecoregion"]
    df = df[list(zones.ZONE_COLUMNS)]
    df = df.join(
        cells.groupby(ZONE_KEYS)["mean_fishing_hours"].sum().rename("hours"),
        on=ZONE_KEYS,
    )
    protected_area = (
        parts.groupby(ZONE_KEYS)["cropped_mpa_area"].sum().rename("total_protected")
    )
    df = df.join(protected_area, on=ZONE_KEYS)
    return df.eval(
        f"norm_hours = hours / {AREA}\npercent_protected = total_protected / {AREA}"
    )


@pytest.fixture(scope="module")
def ecoregions(data_dir):
    return read_rows(data_dir, "ecoregions")


@pytest.fixture(scope="module")
def waters(data_dir):
    return union_shapes_by_key(read_rows(data_dir, "eez"), "iso_ter1")


@pytest.fixture(scope="module")
def regions(ecoregions):
    return union_shapes_by_key(ecoregions, "ecoregion")


@pytest.fixture(scope="module")
def zone_table(waters, regions):
    return cut(waters, regions, [*ZONE_KEYS, AREA])


@pytest.fixture(scope="module")
def realm_table(waters, ecoregions):
    return cut(
        waters, union_shapes_by_key(ecoregions, "realm"), ["iso3", "realm", "area_km2"]
    )


@pytest.fixture(scope="module")
def cells(duck):
    return duck.sql(POINT_IN_POLYGON_JOIN).df()


@pytest.fixture(scope="module")
def footprints(spark, data_dir):
    df = pd.DataFrame(coverage.read_footprints(spark, data_dir).toArrow().to_pylist())
    return df.assign(edges=df.pop("geom").map(brute_force.edges_of))


@pytest.fixture(scope="module")
def parts(footprints, zone_table, waters, regions):
    return overlay_footprints(footprints, zone_table, waters, regions)


@pytest.fixture(scope="module")
def united(parts, zone_table, waters, regions):
    areas = {
        (iso3, ecoregion): brute_force.km2(
            list(edges), waters[iso3], regions[ecoregion]
        )
        for (iso3, ecoregion), edges in parts.groupby(ZONE_KEYS)["edges"]
    }
    keys = map(tuple, zone_table[ZONE_KEYS].values)
    df = zone_table.assign(protected_km2=[areas.get(key, 0) for key in keys])
    return df.eval(f"protected_fraction = protected_km2 / {AREA}")


@pytest.fixture(scope="module")
def americas(data_dir, zone_table, cells, parts, ecoregions):
    rows = read_rows(data_dir, "country_regions")
    countries = [row["iso3v10"] for row in rows if row["epi_regions"] in study.AMERICAS]
    americas_zones = zone_table[zone_table["iso3"].isin(countries)]
    return master(
        americas_zones, cells, parts[parts["owner"].isin(countries)], ecoregions
    )


@pytest.fixture(scope="module")
def latin_america(spark, data_dir, regions, footprints, ecoregions):
    simplified_eezs = [
        row | {"geom": polygon(*brute_force.simplified_rings(row["geom"], 0.1))}
        for row in read_rows(data_dir, "eez")
        if row["iso_ter1"] in study.LATIN_AMERICA
    ]
    waters = union_shapes_by_key(simplified_eezs, "iso_ter1")
    zone_table = cut(waters, regions, [*ZONE_KEYS, AREA])
    with connect_duckdb(data_dir) as duck:
        duck.register("eez", make_arrow_table(simplified_eezs, SCHEMAS["eez"]))
        cells = duck.sql(POINT_IN_POLYGON_JOIN).df()
    cells = cells.query("-118 <= lon <= -55 and -67 <= lat <= 33")
    latam_footprints = footprints[footprints["iso3"].isin(study.LATIN_AMERICA)]
    df = master(
        zone_table,
        cells,
        overlay_footprints(latam_footprints, zone_table, waters, regions),
        ecoregions,
    )
    return df.fillna({"norm_hours": 0, "percent_protected": 0})


@pytest.fixture(scope="module")
def centroids(spark, data_dir):
    return to_pandas(
        attribution.read_centroids(spark, data_dir, "wdpa_pid", "orig_name")
    )


@pytest.fixture(scope="module")
def credited(centroids, zone_table, waters, regions):
    matches = []
    for iso3, ecoregion, area in zone_table.values:
        west, south, east, north = brute_force.bounds(np.vstack(waters[iso3]))
        candidates = centroids.query(
            f"{west} <= lon <= {east} and {south} <= lat <= {north}"
        )
        for point in candidates.to_dict("records"):
            shape_groups = (
                [eez_shape, *regions[ecoregion]] for eez_shape in waters[iso3]
            )
            if any(
                brute_force.covers(shapes, point["lon"], point["lat"])
                for shapes in shape_groups
            ):
                matches.append(
                    point | {"iso3": iso3, "ecoregion": ecoregion, AREA: area}
                )
    df = pd.DataFrame(matches)
    total_rep_area = df.groupby(ZONE_KEYS)["rep_area"].transform(
        lambda areas: areas.sum(skipna=False)
    )
    return df.assign(
        own_share=df["rep_area"] / df[AREA], zone_share=total_rep_area / df[AREA]
    )


def assert_job_output(job, spark, data_dir, expected):
    result = job(spark, data_dir)
    assert_same_rows(result, expected[result.columns], **TOLERANCES)


def test_zone_areas(spark, data_dir, zone_table):
    assert_same_rows(
        zones.build_zones(spark, data_dir).select(*ZONE_KEYS, AREA),
        zone_table,
        **TOLERANCES,
    )


def test_country_prefilter_matches_postfilter(spark, data_dir, zone_table):
    countries = ["KIR", "PER", "NA"]
    result = zones.build_zones(spark, data_dir, countries=countries).select(
        *ZONE_KEYS, AREA
    )
    assert_same_rows(
        result, zone_table[zone_table["iso3"].isin(countries)], **TOLERANCES
    )


def with_fishing_pressure(df, cells, keys, area_col):
    hours = cells.drop_duplicates([*keys, "lat", "lon"]).groupby(keys)[
        "mean_fishing_hours"
    ]
    df = df.join(hours.agg(n_cells="count", hours="sum"), on=keys).fillna(
        {"n_cells": 0}
    )
    return df.eval(f"norm_hours = hours / {area_col}")


def test_effort_by_zone(spark, data_dir, zone_table, cells):
    assert_job_output(
        zones.effort_by_zone,
        spark,
        data_dir,
        with_fishing_pressure(zone_table, cells, ZONE_KEYS, AREA),
    )


def test_effort_by_realm(spark, data_dir, realm_table, cells):
    expected = with_fishing_pressure(realm_table, cells, ["iso3", "realm"], "area_km2")
    expected["eez_realm"] = expected["iso3"] + " " + expected["realm"]
    assert_job_output(zones.effort_by_realm, spark, data_dir, expected)


def test_realm_profile(spark, data_dir, duck, ecoregions, regions, footprints):
    site_shapes = footprints["edges"][footprints["wdpaid"].isin(study.PROFILE_SITES)]
    site_shapes = site_shapes[footprints["source"] == "polygons"]
    names = [
        row["ecoregion"] for row in ecoregions if row["realm"] == study.PROFILE_REALM
    ]
    df = pd.DataFrame({"ecoregion": names})
    df["area_km2"] = [brute_force.km2(regions[name]) for name in names]
    overlap_areas = [
        sum(brute_force.km2([edges], regions[name]) for edges in site_shapes)
        for name in names
    ]
    df["protected_km2"] = [km2 or None for km2 in overlap_areas]
    df["protected_fraction"] = (overlap_areas / df["area_km2"]).fillna(0)
    cells = duck.sql(f"""WITH {EFFORT_CTE}, {YEARLY_MEANS_CTE}, {ECOREGION_PROBES_CTE}
        FROM yearly_means JOIN ecoregion_probes USING (lat, lon)
        WHERE mean_fishing_hours > 0 AND lon <= -100 AND abs(lat) <= 30""").df()
    expected = with_fishing_pressure(df, cells, ["ecoregion"], "area_km2")
    assert_job_output(zones.realm_profile, spark, data_dir, expected)


def test_overlay_join(spark, data_dir, parts):
    assert_job_output(coverage.polygon_overlay_join, spark, data_dir, parts)


def test_coverage_by_overlay(spark, data_dir, zone_table, parts, as_on_a_cluster):
    totals = parts.groupby(ZONE_KEYS)["cropped_mpa_area"].agg(
        n_footprints="count", total_protected="sum"
    )
    expected = zone_table.join(totals, on=ZONE_KEYS).fillna({"n_footprints": 0})
    expected["percent_protected"] = expected["total_protected"] / expected[AREA]
    assert_job_output(coverage.coverage_by_overlay, spark, data_dir, expected)


def test_coverage_by_union(spark, data_dir, united):
    assert_job_output(coverage.coverage_by_union, spark, data_dir, united)


def test_approx_zone_coverage_is_within_tolerance(spark, data_dir, united):
    joined = to_pandas(coverage.approx_zone_coverage(spark, data_dir)).merge(
        united, how="outer"
    )
    error = (joined["approx_fraction"] - joined["protected_fraction"]).abs()
    assert (error <= np.maximum(0.01, 100 / joined[AREA]) / 2).all()
    assert joined["approx_fraction"].between(0, 1).all()


def test_cumulative_protection(spark, data_dir, zone_table, parts, ecoregions):
    parts_with_year = parts.assign(year=parts["status_yr"].fillna(0).clip(lower=0))
    df = parts_with_year.groupby(["ecoregion", "year"])["cropped_mpa_area"].agg(
        added_km2="sum"
    )
    df["cumulative_km2"] = df.groupby("ecoregion")["added_km2"].cumsum()
    total_area = zone_table.groupby("ecoregion")[AREA].sum()
    df["cumulative_fraction"] = df["cumulative_km2"] / total_area
    expected = df.reset_index().merge(pd.DataFrame(ecoregions))
    assert_job_output(coverage.cumulative_protection, spark, data_dir, expected)


def test_protection_gaps(spark, data_dir, united):
    df = united.query("iso3 != 'NA'")
    fractions_by_ecoregion = df.groupby("ecoregion")["protected_fraction"]
    stats = fractions_by_ecoregion.agg(
        n_countries="count", best_fraction="max", worst_fraction="min"
    )
    df = df.join(stats, on="ecoregion")
    df["shortfall_km2"] = (df[AREA] / 10 - df["protected_km2"]).clip(lower=0)
    assert_job_output(
        coverage.protection_gaps, spark, data_dir, df.query("n_countries > 1")
    )


def test_protection_by_region(
    spark, data_dir, zone_table, parts, waters, regions, ecoregions
):
    rows = []
    for ecoregion, countries in zone_table.groupby("ecoregion")["iso3"]:
        zone_shapes = [
            brute_force.boundary([waters[iso3], regions[ecoregion]])
            for iso3 in countries
        ]
        sites = list(parts["edges"][parts["ecoregion"] == ecoregion])
        rows.append(
            (
                ecoregion,
                brute_force.km2(zone_shapes),
                brute_force.km2(zone_shapes, sites) if sites else 0,
            )
        )
    measures = ["sea_km2", "protected_km2", "shortfall_km2"]
    df = pd.DataFrame(rows, columns=["ecoregion", *measures[:2]]).merge(
        pd.DataFrame(ecoregions)
    )
    df["shortfall_km2"] = (df["sea_km2"] / 10 - df["protected_km2"]).clip(lower=0)

    result = to_pandas(coverage.protection_by_region(spark, data_dir))
    hierarchy = ["realm", "province", "ecoregion"]
    for depth, level in enumerate(["world", *hierarchy]):
        totals = (
            df.assign(level=level)
            .groupby(["level", *hierarchy[:depth]])[measures]
            .sum()
        )
        expected = totals.reset_index().eval(
            "protected_fraction = protected_km2 / sea_km2"
        )
        assert_same_rows(
            result[result["level"] == level][expected.columns], expected, **TOLERANCES
        )


def test_americas_masterdata(spark, data_dir, americas):
    assert_job_output(masterdata.zone_masterdata, spark, data_dir, americas)


def test_latin_america_masterdata(spark, data_dir, latin_america):
    assert_job_output(
        masterdata.latin_america_masterdata, spark, data_dir, latin_america
    )


def test_protection_vs_pressure(spark, data_dir, americas, latin_america):
    filtered_americas = americas.query("norm_hours < 3 and percent_protected < 1")
    scopes = {"americas": filtered_americas, "latin_america": latin_america}
    df = pd.concat(scope_df.assign(scope=scope) for scope, scope_df in scopes.items())
    bin_labels = np.array(["under_10", "10_to_30", "30_or_more"])
    df["protection"] = bin_labels[np.digitize(df["percent_protected"], [0.1, 0.3])]
    df["mean_norm_hours"] = df.groupby("scope")["norm_hours"].transform("mean")
    df["high_pressure"] = df["norm_hours"] > df["mean_norm_hours"]
    assert_job_output(masterdata.protection_vs_pressure, spark, data_dir, df)


def test_coverage_by_centroid(spark, data_dir, credited):
    assert_job_output(attribution.coverage_by_centroid, spark, data_dir, credited)


def test_overcoverage(spark, data_dir, credited):
    expected = credited.query("own_share > 1 or zone_share > 1")
    assert_job_output(attribution.overcoverage_audit, spark, data_dir, expected)


def test_realm_coverage_by_centroid(spark, data_dir, credited, realm_table, ecoregions):
    keys = ["iso3", "realm"]
    points = credited.merge(pd.DataFrame(ecoregions)).drop_duplicates(
        [*PIECE_KEYS, *keys]
    )
    totals = points.groupby(keys)["rep_area"].agg(
        n_points="size", protected_area=lambda areas: areas.sum(skipna=False)
    )
    expected = realm_table.join(totals, on=keys).dropna()
    expected["norm_protected_area"] = expected["protected_area"] / expected["area_km2"]
    assert_job_output(attribution.realm_coverage_by_centroid, spark, data_dir, expected)


@pytest.fixture(scope="module")
def lost(centroids, credited):
    return centroids[
        ~centroids.set_index(PIECE_KEYS).index.isin(
            credited.set_index(PIECE_KEYS).index
        )
    ]


def test_unassigned_sites(spark, data_dir, lost):
    assert_job_output(attribution.unassigned_mpas, spark, data_dir, lost)


def test_nearest_zone_assignment(spark, data_dir, lost):
    zone_edges = {
        (row["iso3"], row["ecoregion"]): brute_force.edges_of(row["geom"])
        for row in zones.read_zones(spark, data_dir).toArrow().to_pylist()
    }
    rows = []
    for point in lost.to_dict("records"):
        distances = {
            k: brute_force.distance(e, point["lon"], point["lat"])
            for k, e in zone_edges.items()
        }
        min_distance = min(distances.values())
        nearest_zone = min(
            key
            for key, distance in distances.items()
            if distance <= min_distance + 1e-9
        )
        rows.append(
            point | dict(zip(ZONE_KEYS, nearest_zone)) | {"distance_deg": min_distance}
        )
    assert_job_output(
        attribution.nearest_zone_assignment, spark, data_dir, pd.DataFrame(rows)
    )


def test_footprints_match_polygon_parts_and_buffered_points(
    spark, data_dir, footprints
):
    result = to_pandas(protected_areas.mpa_footprints(spark, data_dir)).set_index(
        PIECE_KEYS
    )
    shapes = footprints.set_index(PIECE_KEYS)["edges"].sort_index()
    assert sorted(result.index) == list(shapes.index)
    for row in read_rows(data_dir, "mpa_points"):
        for piece, ring in enumerate(brute_force.extract_rings(row["geom"]), start=1):
            key = "points", row["feature_id"], piece
            assert (key in shapes) == ((row["rep_area"] or 0) > 0)
            if key in shapes:
                assert shapes[key] == pytest.approx(
                    brute_force.circle(*ring[0], row["rep_area"])
                )
                assert result["mpa_area"][key] == row["rep_area"]
    for key, edges in shapes[["polygons"]].items():
        assert result["mpa_area"][key] == pytest.approx(
            brute_force.km2([edges]), 1e-9, 1e-8
        )
