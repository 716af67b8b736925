"""Overlap detection within a polygon layer: overlapping pairs and their connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from seaquilt.functions import geometry as G
from seaquilt.functions import shapes
from seaquilt.operators.box_join import (
    TILE_KEYS,
    box_join,
    overlaps_in_tile,
    explode_to_tiles,
)
from seaquilt.operators.components import connected_components
from seaquilt.operators.evaluation import (
    broadcast_if_small,
    salted_join,
    salt_join_inputs,
    spread,
)
from seaquilt.operators.features import repair_and_explode
from seaquilt.operators.spatial_join import SLIVER_KM2, clip_pairs
from seaquilt.session import materialize

_TILE_SIDES = tuple(4.0**power for power in range(-3, 3))
_PIECE_BYTES = 48


class Overlaps:
    """Find overlaps between the even-odd areas of features with a unique integer ``key``.

    Features with identical coordinates are deduplicated into one *shape*, identified by their
    minimum key. Each piece of a shape is indexed separately, so a scattered multipolygon such as
    an archipelago does not produce one huge bounding box.
    """

    def __init__(self, features: DataFrame, key: str):
        geom = col("geom")
        self._members = materialize(_assign_shape_ids(features, key))
        shape_ids = self._members.filter("feature = shape").select("shape")
        distinct_shapes = features.select(col(key).alias("shape"), geom).join(
            shape_ids, "shape", "semi"
        )
        self._pieces = materialize(
            repair_and_explode(spread(distinct_shapes, "shape")).select(
                struct("shape", "piece").alias("id"),
                "area_km2",
                geom,
                G.envelope(geom).alias("_box"),
                shapes.build_latitude_index(geom.coords).alias("_bands"),
            )
        )
        self._areas = materialize(
            self._pieces.groupBy("id.shape").agg(F.sum("area_km2").alias("area_km2"))
        )
        self._boxes = self._pieces.select(
            struct("area_km2", "id").alias("piece"), col("_box").alias("box")
        )

    def pairs(self) -> DataFrame:
        """Return overlapping pairs ``feature_a < feature_b`` with ``shared_km2`` and ``smaller_km2``."""
        left = self._boxes.toDF("a", "box_a")
        right = self._boxes.toDF("b", "box_b")
        candidates = box_join(left, "box_a", right, "box_b", _TILE_SIDES, salted=True)
        cross_shape_pairs = self._measure(candidates.filter("a.id.shape < b.id.shape"))
        same_shape_pairs = self._areas.filter(col("area_km2") > SLIVER_KM2).selectExpr(
            "shape AS shape_a", "shape AS shape_b", "area_km2 AS shared_km2"
        )
        members = materialize(
            self._members.join(self._areas, "shape").select(
                "shape", "feature", "area_km2"
            )
        )
        with_feature_a = cross_shape_pairs.unionByName(same_shape_pairs).join(
            members.toDF("shape_a", "a", "km2_a"), "shape_a"
        )
        return (
            salted_join(
                with_feature_a, members.toDF("shape_b", "b", "km2_b"), ["shape_b"]
            )
            .filter("shape_a != shape_b OR a < b")
            .select(
                least("a", "b").alias("feature_a"),
                greatest("a", "b").alias("feature_b"),
                "shared_km2",
                least("km2_a", "km2_b").alias("smaller_km2"),
            )
        )

    def groups(self) -> DataFrame:
        """Assign each ``feature`` a ``group_id``: the minimum key in its connected component.

        A set of n mutually overlapping shapes has O(n^2) pairs but needs only O(n) graph edges.
        Each piece is therefore first tested against the largest piece in its tile, and the full
        search then skips pairs that those edges already connect.
        """
        tiles = explode_to_tiles(self._boxes, "box", _TILE_SIDES)
        home_tiles = tiles.filter("_home")
        largest_pieces = broadcast_if_small(
            home_tiles.groupBy(*TILE_KEYS).agg(F.max("piece").alias("b")), _PIECE_BYTES
        )
        candidates = (
            home_tiles.join(largest_pieces, list(TILE_KEYS))
            .selectExpr("piece AS a", "b")
            .distinct()
        )
        initial_edges = self._measure(candidates.filter("a.id.shape != b.id.shape"))
        initial_components = connected_components(initial_edges, "shape_a", "shape_b")

        tiles = _with_component(
            tiles.withColumn("shape", col("piece.id.shape")), initial_components
        )
        remaining_edges = self._measure(_find_cross_component_pairs(tiles)).select(
            "shape_a", "shape_b"
        )
        components = connected_components(
            remaining_edges.union(initial_components), "shape_a", "shape_b"
        )

        members = _with_component(self._members, components).join(
            self._areas, "shape", "left"
        )
        has_area = col("area_km2") > SLIVER_KM2
        group_id = when(has_area, col("component")).otherwise(col("feature"))
        return members.select("feature", group_id.alias("group_id"))

    def _fetch(self, candidates: DataFrame) -> DataFrame:
        """Join each pair to the geometry of its smaller piece and the edge index of the larger one.

        Every piece in a dense cluster is tested against the same piece, creating a hot key.
        Adaptive query execution cannot account for the cost of clipping, so those pairs are salted
        and repartitioned.
        """
        pairs = candidates.selectExpr(
            "least(a, b).id AS id", "greatest(a, b).id AS larger"
        )
        bands = self._pieces.selectExpr("id AS larger", "_bands")
        bands, pairs = salt_join_inputs(bands, materialize(pairs), ["larger"])
        smaller_pieces = pairs.join(self._pieces.drop("_bands"), "id")
        return spread(smaller_pieces, "larger", "_salt").join(
            bands.hint("merge"), ["larger", "_salt"]
        )

    def _measure(self, candidates: DataFrame) -> DataFrame:
        """Sum the intersection areas of pieces ``a`` and ``b`` per shape pair, dropping slivers."""
        shape_cols = "id.shape", "larger.shape"
        return (
            clip_pairs(self._fetch(candidates))
            .groupBy(
                least(*shape_cols).alias("shape_a"),
                greatest(*shape_cols).alias("shape_b"),
            )
            .agg(F.sum("area_km2").alias("shared_km2"))
            .filter(col("shared_km2") > SLIVER_KM2)
        )


def _assign_shape_ids(features: DataFrame, key: str) -> DataFrame:
    """Map each ``feature`` to a ``shape``: the minimum key among features with equal coordinates."""
    geom = col("geom")
    hashes = xxhash64(geom.coords), F.hash(geom.coords), xxhash64(G.envelope(geom))
    fingerprint = concat_ws(" ", *hashes, G.n_rings(geom)).alias("print")
    fingerprints = materialize(features.select(col(key).alias("feature"), fingerprint))
    fingerprint_groups = fingerprints.groupBy("print").agg(
        F.min("feature").alias("least"), count("*").alias("n")
    )
    joined = fingerprints.join(
        broadcast_if_small(fingerprint_groups.filter("n > 1")), "print", "left"
    )
    return joined.select("feature", coalesce("least", "feature").alias("shape"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "shape"), "shape", "left")
    return labelled.withColumn("component", coalesce("component", "shape"))


def _find_cross_component_pairs(tiles: DataFrame) -> DataFrame:
    """Find pairs of pieces from different components whose bounding boxes intersect.

    Each tile's largest component appears on only one side of the join, to avoid self-joining it.
    """
    component_sizes = tiles.filter("_home").groupBy(*TILE_KEYS, "component").count()
    largest_component = F.max(struct("count", "component")).component.alias("main")
    largest_per_tile = broadcast_if_small(
        component_sizes.groupBy(*TILE_KEYS).agg(largest_component)
    )
    tiles = materialize(tiles.join(largest_per_tile, list(TILE_KEYS)))

    def select_join_side(alias: str) -> DataFrame:
        return tiles.selectExpr(
            *TILE_KEYS,
            f"piece AS {alias}",
            f"box AS box_{alias}",
            f"_home AS home_{alias}",
            f"struct(component = main AS is_main, component) AS rank_{alias}",
        )

    return (
        salted_join(
            select_join_side("a").filter("NOT rank_a.is_main"),
            select_join_side("b"),
            TILE_KEYS,
        )
        .filter("(home_a OR home_b) AND rank_a < rank_b")
        .filter(overlaps_in_tile("box_a", "box_b"))
    )
