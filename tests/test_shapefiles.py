"""Tests for shapefile ingestion using generated shapefiles, some deliberately corrupted."""

import math
import struct

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from seaquilt.functions import projection
from seaquilt.functions.names import clean_names
from seaquilt.kernels.shapefile import RECORDS_PER_CHUNK, read_chunk, read_layout
from seaquilt.plans import layers, masterdata
from seaquilt.sources.byte_ranges import can_read_ranges, opened
from seaquilt.sources.shapefiles import decode_sets, read_shapefile_folder
from seaquilt.sources.store import ProductStore
from tests.brute_force import extract_rings
from tests.support import (
    assert_same_rows,
    box,
    points,
    polygon,
    read_rows,
    make_effort_record,
    to_pandas,
    collect_row_set,
    write_tables,
)

EQUAL_AREA_WKT = 'PROJCS["x",PROJECTION["Cylindrical_Equal_Area"],PARAMETER["Standard_Parallel_1",45.0]]'
NULL_SHAPE = struct.pack("<i", 0)


def point(x, y):
    return struct.pack("<i2d", 1, x, y)


def encode_multipoint(*coords):
    return struct.pack("<i32xi", 8, len(coords)) + b"".join(
        struct.pack("<2d", *p) for p in coords
    )


def rings(*open_rings):
    closed = [[*ring, ring[0]] for ring in open_rings]
    offsets = [sum(map(len, closed[:i])) for i in range(len(closed))]
    header = struct.pack(
        f"<i32xii{len(offsets)}i", 5, len(offsets), sum(map(len, closed)), *offsets
    )
    return header + b"".join(
        struct.pack("<2d", *vertex) for ring in closed for vertex in ring
    )


def make_clockwise_box(*bounds):
    return box(*bounds)[::-1]


def project_to_equal_area(ring, parallel=45, meridian=0, easting=0, northing=0):
    """Project a lon/lat ring to cylindrical equal-area coordinates on the WGS84 ellipsoid."""
    semi_major_axis = 6378137
    e = 0.0818191908426215
    parallel_rad = math.radians(parallel)
    scale = math.cos(parallel_rad) / math.sqrt(1 - (e * math.sin(parallel_rad)) ** 2)

    def project(lon, lat):
        sin_lat = math.sin(math.radians(lat))
        authalic_q = (1 - e * e) * (
            sin_lat / (1 - (e * sin_lat) ** 2) + math.atanh(e * sin_lat) / e
        )
        x = semi_major_axis * scale * math.radians(lon - meridian)
        y = semi_major_axis * authalic_q / (2 * scale)
        return easting + x, northing + y

    return [project(*vertex) for vertex in ring]


def make_shapefile(name, shapes, attributes=None, deleted=(), prj=None, cpg=None):
    attributes = attributes or {"ID": [str(i) for i in range(len(shapes))]}
    body = index = b""
    for record_no, shape in enumerate(shapes, start=1):
        index += struct.pack(">ii", 50 + len(body) // 2, len(shape) // 2)
        body += struct.pack(">ii", record_no, len(shape) // 2) + shape
    shp, shx = (
        struct.pack(">i20xi72x", 9994, 50 + len(raw) // 2) + raw
        for raw in (body, index)
    )
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(shapes),
        33 + 32 * len(attributes),
        1 + 12 * len(attributes),
    )
    dbf += (
        b"".join(
            struct.pack("11sc4xB15x", field.encode(), b"C", 12) for field in attributes
        )
        + b"\r"
    )
    for record_no, values in enumerate(zip(*attributes.values()), start=1):
        dbf += b"*" if record_no in deleted else b" "
        dbf += b"".join(value.encode(cpg or "latin-1").center(12) for value in values)
    return {"layer": name, "shp": shp, "shx": shx, "dbf": dbf, "prj": prj, "cpg": cpg}


def write_shapefiles(data_dir, shapefiles):
    (data_dir / "layer_files").mkdir()
    for shapefile in shapefiles:
        for extension, content in shapefile.items():
            if extension != "layer" and content is not None:
                path = data_dir / "layer_files" / f"{shapefile['layer']}.{extension}"
                path.write_bytes(
                    content.encode() if isinstance(content, str) else content
                )
    return data_dir


def test_names_are_cleaned_and_made_unique():
    names = ["GeoName", "ISO TER1", "Area (km2)", "NAME", "name", "_Name_"]
    assert clean_names(names) == [
        "geo_name",
        "iso_ter1",
        "area_km2",
        "name",
        "name_2",
        "name_3",
    ]
    assert clean_names(["a", "a", "a_2", "a_3", "a"]) == [
        "a",
        "a_2",
        "a_2_2",
        "a_3",
        "a_4",
    ]


def test_ingests_point_multipoint_and_null_records(spark, tmp_path):
    shapefiles = [
        make_shapefile(
            "sites v1.2", [point(1, 2), point(3, 4), NULL_SHAPE], deleted=[2]
        ),
        make_shapefile(
            "reefs", [encode_multipoint((1, 5), (2, 4))], prj='GEOGCS["WGS 84"]'
        ),
        make_shapefile("long", [point(0, 0)] * (2 * RECORDS_PER_CHUNK + 1)),
    ]
    records = layers.layer_ingest(spark, write_shapefiles(tmp_path, shapefiles))
    assert collect_row_set(records.where("layer != 'long'")) == {
        ("sites v1.2", 1, "POINT", 0, 0, 1, 1, 2, 1, 2),
        ("sites v1.2", 3, None, 0, 0, 0, None, None, None, None),
        ("reefs", 1, "MULTIPOINT", 0, 0, 2, 1, 4, 2, 5),
    }
    record_numbers = to_pandas(records.where("layer = 'long'"))["record_no"]
    assert sorted(record_numbers) == list(range(1, 2 * RECORDS_PER_CHUNK + 2))


def test_read_chunk_reads_only_required_bytes_with_out_of_order_shape():
    class ReadTrackingBytes(bytes):
        def __getitem__(self, key):
            reads.append(super().__getitem__(key))
            return reads[-1]

    shapes = [point(x, 0) for x in range(20 * RECORDS_PER_CHUNK)]
    reads = []
    shapefile = make_shapefile("large", shapes)
    moved_idx = RECORDS_PER_CHUNK + 9
    shx = bytearray(shapefile["shx"])
    offset = 100 + 8 * moved_idx
    shx[offset : offset + 8], shapes[moved_idx] = shx[-8:], shapes[-1]
    buffers = [
        ReadTrackingBytes(content)
        for content in (shapefile["shp"], shx, shapefile["dbf"])
    ]
    chunk = read_chunk(*buffers, read_layout(*buffers, "UTF-8"), RECORDS_PER_CHUNK + 1)
    expected_indices = range(RECORDS_PER_CHUNK, 2 * RECORDS_PER_CHUNK)
    assert chunk["shapes"] == [shapes[i] for i in expected_indices]
    assert list(map(int, chunk["rows"])) == list(expected_indices)
    assert len(reads) <= 8 and sum(map(len, reads)) < sum(map(len, buffers)) / 19


def test_files_are_sliced_like_bytes(tmp_path):
    content = bytes(range(10))
    (tmp_path / "a b%20#.shp").write_bytes(content)
    with opened([f"file:{tmp_path}/a b%20#.shp"]) as (file,):
        assert len(file) == len(content)
        for byte_range in (
            slice(3),
            slice(4, 7),
            slice(8, 1 << 40),
            slice(50, 60),
            slice(5, 2),
        ):
            assert file[byte_range] == content[byte_range]
    assert can_read_ranges(f"file:{tmp_path}") and not can_read_ranges(
        f"other://host{tmp_path}"
    )


def test_range_reads_match_whole_file_reads(spark, tmp_path):
    valid = make_shapefile(
        "large", [point(x / 100, 0) for x in range(3 * RECORDS_PER_CHUNK)]
    )
    # Synthetic corruption: the last index entry points far past the end of the file.
    corrupt = valid | {"layer": "astray", "shx": valid["shx"][:-8] + b"\xff" * 8}
    (data_dir := tmp_path / "50% a?b#c").mkdir()
    folder = (
        write_shapefiles(data_dir, [valid, corrupt, make_shapefile("empty", [])])
        / "layer_files"
    )
    paths_df, contents_df = (
        read_shapefile_folder(spark, folder, mode) for mode in (None, False)
    )
    assert (dict(paths_df.dtypes)["shp"], dict(contents_df.dtypes)["shp"]) == (
        "string",
        "binary",
    )
    by_range, by_file = (
        [sorted(df.collect()) for df in decode_sets(src)]
        for src in (paths_df, contents_df)
    )
    assert by_range == by_file
    records, rejected = by_range
    assert [row.record_no for row in records] == list(
        range(1, 3 * RECORDS_PER_CHUNK + 1)
    )
    assert [row.layer for row in rejected] == ["astray"]


def test_holes_are_assigned_to_innermost_enclosing_shell(spark, tmp_path):
    holes = box(21, 1, 22, 2), box(4, 4, 5, 5), box(1, 1, 8, 8)
    shells = (
        make_clockwise_box(0, 0, 9, 9),
        make_clockwise_box(20, 0, 23, 3),
        make_clockwise_box(3, 3, 6, 6),
    )
    data_dir = write_shapefiles(
        tmp_path, [make_shapefile("zones", [rings(*holes, *shells)])]
    )
    records = layers.layer_ingest(spark, data_dir, tmp_path / "out")
    assert collect_row_set(records, "kind", "n_shells", "n_holes", "n_vertices") == {
        ("POLYGON", 3, 3, 30)
    }
    geom = ProductStore(spark, tmp_path / "out").read("ingested_layers").first().geom
    min_lons = [
        [ring[:, 0].min() for ring in extract_rings({"coords": [part]})]
        for part in geom.coords
    ]
    assert min_lons == [[0, 1], [20, 21], [3, 4]]


def test_invalid_shapefiles_are_rejected_entirely(spark, tmp_path):
    valid = make_shapefile("sound", [point(1, 2)], {"NAME": ["Bah\xeda"]})
    # The defects in these shapefiles are synthetic.
    invalid = [
        valid | {"layer": "cut_short", "shp": valid["shp"][:-4]},
        valid | {"layer": "stub", "shp": b"\0\0"},
        valid | {"layer": "no_index", "shx": None},
        valid | {"layer": "short_table", "dbf": valid["dbf"][:-5]},
        valid | {"layer": "wrong_encoding", "cpg": "UTF-8"},
        valid | {"layer": "mercator", "prj": 'PROJCS["x",PROJECTION["Mercator"]]'},
        valid
        | {"layer": "polar_parallel", "prj": EQUAL_AREA_WKT.replace("45.0", "90.0")},
        make_shapefile(
            "late_fault", [point(1, 2)] * RECORDS_PER_CHUNK + [struct.pack("<i", 3)]
        ),
    ]
    records = layers.layer_ingest(
        spark, write_shapefiles(tmp_path, [valid, *invalid]), tmp_path / "out"
    )
    assert collect_row_set(records, "layer") == {("sound",)}
    reasons = dict(
        collect_row_set(ProductStore(spark, tmp_path / "out").read("rejected_layers"))
    )
    assert set(reasons) == {shapefile["layer"] for shapefile in invalid}
    assert (reasons["no_index"], reasons["mercator"]) == (
        "missing shx",
        "unknown projection",
    )


def test_attributes_are_decoded_and_trimmed(spark, tmp_path):
    attributes = {"GeoName": ["Bah\xeda"], "AREA": ["1.50"], "area": [""]}
    shapefiles = [
        make_shapefile(str(cpg), [NULL_SHAPE], attributes, cpg=cpg)
        for cpg in ("UTF-8", None)
    ]
    result_df = layers.layer_attributes(
        spark, write_tables(tmp_path, layer_files=shapefiles)
    )
    fields = [(1, "geo_name", "Bah\xeda"), (2, "area", "1.50"), (3, "area_2", None)]
    assert collect_row_set(result_df) == {
        (name, 1, *field) for name in ("UTF-8", "None") for field in fields
    }


def test_zone_layers_are_reprojected_to_degrees_and_unioned(spark, tmp_path):
    shapes = [rings(make_clockwise_box(0, 0, 788468.351, 3060851.049)), NULL_SHAPE]
    shapefiles = [
        make_shapefile(
            "extra",
            shapes,
            {"X": ["", ""], "ISO Ter1": ["FJI", ""]},
            prj=EQUAL_AREA_WKT,
        ),
        make_shapefile("no_territory", shapes),
    ]
    eez = [
        (5, "", "KIR", polygon(box(0, 0, 10, 20))),
        (6, "", "PER", polygon(box(0, 0, 1, 1))),
    ]
    union_df = layers.eez_layer_union(
        spark, write_tables(tmp_path, layer_files=shapefiles, eez=eez)
    )
    eez_row, reprojected_row, null_row = sorted(union_df.collect())
    assert eez_row[:4] == ("eez", "eez", 5, "KIR")
    assert reprojected_row == (
        "layer_files",
        "extra",
        1,
        "FJI",
        pytest.approx(eez_row.area_km2),
    )
    assert null_row == ("layer_files", "extra", 2, None, 0)


def test_inverse_projection_uses_prj_parameters(spark, tmp_path):
    params = {"standard_parallel_1": 30, "Central_Meridian": -150}
    params |= {"False_Easting": 5e5, "False_Northing": -1e6}
    params_wkt = ",".join(
        f'PARAMETER["{name}",{value}]' for name, value in params.items()
    )
    prj = f'PROJCS["x",PROJECTION["Cylindrical_Equal_Area"],{params_wkt}]'
    shape = encode_multipoint(
        *project_to_equal_area([(-170, -20), (-100, 60)], *params.values())
    )
    records = layers.layer_ingest(
        spark, write_shapefiles(tmp_path, [make_shapefile("a", [shape], prj=prj)])
    )
    assert records.first()[-4:] == pytest.approx((-170, -20, -100, 60))


def test_masterdata_matches_across_geographic_projected_and_shapefile_inputs(
    spark, tmp_path
):
    eez_ring = box(0.05, 0.05, 3.05, 2.05)
    mpa_ring = box(2, 1, 4, 1.5)
    ecoregion_ring = box(-1, -1, 2.5, 3)

    def write_inputs(name, make_geom, **extra_tables):
        return write_tables(
            tmp_path / name,
            effort_raw=[
                make_effort_record("2014-01-01", 1, lon, 1, 5) for lon in (1, 9)
            ],
            country_regions=[("AAA", "North America")],
            ecoregions=[("Reefs", "Tropics", "Warm", make_geom(ecoregion_ring))],
            eez=[(1, "", "AAA", make_geom(eez_ring))],
            mpa_polygons=[
                {"feature_id": 1, "iso3": "AAA", "geom": make_geom(mpa_ring)}
            ],
            mpa_points=[
                {"feature_id": 1, "iso3": "AAA", "rep_area": 50, "geom": points((1, 1))}
            ],
            **extra_tables,
        )

    expected = to_pandas(
        masterdata.zone_masterdata(spark, write_inputs("degrees", polygon))
    )
    assert (
        list(expected["hours"]) == [5]
        and 0.05 < expected["percent_protected"][0] < 0.06
    )
    projected_dir = write_inputs(
        "metres",
        lambda ring: polygon(project_to_equal_area(ring), crs=projection.EQUAL_AREA),
    )
    assert_same_rows(
        masterdata.zone_masterdata(spark, projected_dir), expected, rtol=1e-6
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="unknown coordinate system"
    ):
        masterdata.zone_masterdata(
            spark, write_inputs("other", lambda r: polygon(r, crs="EPSG:3857"))
        )

    shapefiles = [
        make_shapefile(
            "z",
            [rings(project_to_equal_area(eez_ring[::-1]))],
            {"ISO_Ter1": ["AAA"]},
            prj=EQUAL_AREA_WKT,
        ),
        make_shapefile(
            "s", [rings(mpa_ring[::-1])], {"ISO3": ["AAA"], "REP_AREA": ["1,5"]}
        ),
        make_shapefile(
            "p",
            [point(1, 1), NULL_SHAPE],
            {"RepArea": ["5e1", "9"], "iso3": ["AAA", ""]},
        ),
        make_shapefile("neither", [rings(eez_ring[::-1])]),
    ]
    data_dir = write_inputs("files", polygon, layer_files=shapefiles)
    for name in ("eez", "mpa_polygons", "mpa_points"):
        (tmp_path / "files" / f"{name}.parquet").unlink()
    actual = masterdata.masterdata_from_shapefiles(spark, data_dir)
    assert_same_rows(actual, expected.drop(columns="eez_ecoregion"), rtol=1e-6)
    counts = dict(layers.import_layers(spark, data_dir, data_dir).collect())
    assert counts == {
        "eez": 1,
        "mpa_polygons": 1,
        "mpa_points": 1,
        "rejected_layers": 0,
    }
    assert_same_rows(masterdata.zone_masterdata(spark, data_dir), expected, rtol=1e-6)


def test_ingested_sample_shapefiles_match_record_headers(spark, data_dir):
    records = to_pandas(layers.layer_ingest(spark, data_dir)).set_index(
        ["layer", "record_no"]
    )
    expected = set()
    for shapefile in read_rows(data_dir, "layer_files"):
        shp = shapefile["shp"]
        dbf = shapefile["dbf"]
        offset = 100
        header_bytes, row_bytes = struct.unpack_from("<HH", dbf, 8)
        while offset < len(shp) == 2 * struct.unpack_from(">i", shp, 24)[0]:
            record_no, content_words = struct.unpack_from(">ii", shp, offset)
            if dbf[header_bytes + (record_no - 1) * row_bytes] != ord("*"):
                expected.add((shapefile["layer"], record_no))
                if shp[offset + 8] == 5 and "PROJCS" not in (shapefile["prj"] or ""):
                    *bounds, n_rings, n_points = struct.unpack_from(
                        "<4d2i", shp, offset + 12
                    )
                    _, n_shells, n_holes, *rest = records.loc[
                        shapefile["layer"], record_no
                    ]
                    assert [n_shells + n_holes, *rest] == [n_rings, n_points, *bounds]
            offset += 8 + 2 * content_words
    assert set(records.index) == expected
