"""Versioned storage for job outputs (products).

Each product has its own folder, and each run writes a new numbered version inside it. The
``_current`` pointer file in that folder identifies the current version and is updated last.
Publishing is therefore an atomic, full replacement, and a failed run leaves the previous version
current. Files are never deleted during a read, and readers only need the pointer to find the data.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from seaquilt.session import new_scratch_folder
from seaquilt.sources.files import Files

POINTER_FILE = "_current"

_METADATA_FILE = "_product.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV with a header and schema. ``NA`` and empty values are null; malformed ones fail."""
    return spark.read.csv(
        path, schema, header=True, nullValue="NA", escape='"', mode="FAILFAST"
    )


@dataclass(frozen=True)
class Product:
    """A committed version of a product. ``notes`` holds custom metadata recorded by its job."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType
    notes: dict[str, Any]

    @property
    def version(self) -> str:
        return self.path.rpartition("/")[2]

    def read(self) -> DataFrame:
        """Read this version using the schema it was published with."""
        if self.file_format == "csv":
            return read_typed_csv(self.spark, self.path, self.schema)
        df = self.spark.read.load(self.path, self.file_format, self.schema)
        return df.select(*self.schema.names)


class ProductStore:
    """A store of products under ``root``, which defaults to a new shared scratch folder.

    ``stamp`` is a fingerprint of the inputs. Versions with a different stamp are stale.
    Concurrent writes to the same product are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, stamp: str | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_folder(spark)
        self._stamp = stamp
        self._files = Files(spark)

    def for_options(self, *options: Any) -> ProductStore:
        """Return a view of this store whose products also become stale when ``options`` change."""
        digest = hashlib.sha256(json.dumps(options).encode()).hexdigest()
        return ProductStore(self.spark, self.root, f"{self._stamp}/{digest}")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """List all versions in order, including uncommitted ones."""
        return list(
            filter(_VERSION_PATTERN.fullmatch, self._files.names(self.folder(name)))
        )

    def latest(self, name: str) -> Product | None:
        """Return the current version, or ``None`` if it is missing or stale."""
        version = self._current_version(name)
        if version is None:
            return None
        path = f"{self.folder(name)}/{version}"
        metadata = json.loads(self._files.read_text(f"{path}/{_METADATA_FILE}"))
        if self._stamp not in (None, metadata["stamp"]):
            return None
        schema = StructType.fromJson(metadata["schema"])
        return Product(self.spark, path, metadata["format"], schema, metadata["notes"])

    def get(self, name: str) -> Product:
        product = self.latest(name)
        if product is None:
            raise FileNotFoundError(
                f"{self.folder(name)} holds no finished, current version"
            )
        return product

    def read(self, name: str) -> DataFrame:
        return self.get(name).read()

    def superseded(self, name: str) -> list[str]:
        """List the version paths that new readers no longer need, for storage cleanup.

        Earlier versions referenced by the current version's ``holdings`` note are excluded.
        """
        latest = self.get(name)
        referenced = latest.notes.get("holdings", ())
        older = (version for version in self.versions(name) if version < latest.version)
        return [
            f"{self.folder(name)}/{version}"
            for version in older
            if version not in referenced
        ]

    def publish_table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> Product:
        """Publish as Parquet, which preserves all types, including geometry."""
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        return self._publish(name, writer, "parquet", rows.schema, notes)

    def publish_text(self, name: str, lines_df: DataFrame) -> Product:
        """Publish a single string column as text, one line per row."""
        return self._publish(name, lines_df.write, "text", lines_df.schema, {})

    def publish_csv(
        self,
        name: str,
        rows: DataFrame,
        order_by: Sequence[Column] = (),
        single_file: bool = False,
    ) -> Product:
        """Publish CSV with a header, as part files or as a single file written by one task."""
        if single_file:
            rows = rows.repartition(1)
        if order_by:
            rows = (
                rows.sortWithinPartitions(*order_by)
                if single_file
                else rows.orderBy(*order_by)
            )
        writer = rows.write.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return self._publish(name, writer, "csv", rows.schema, {})

    def _current_version(self, name: str) -> str | None:
        """Read the pointer file, falling back to the latest version that has a metadata file.

        A crash can lose the pointer on file systems without atomic rename.
        """
        folder, files = self.folder(name), self._files
        if files.exists(f"{folder}/{POINTER_FILE}"):
            return files.read_text(f"{folder}/{POINTER_FILE}")
        newest_first = reversed(self.versions(name))
        return next(
            (v for v in newest_first if files.exists(f"{folder}/{v}/{_METADATA_FILE}")),
            None,
        )

    def _publish(
        self,
        name: str,
        writer: DataFrameWriter,
        file_format: str,
        schema: StructType,
        notes: dict,
    ) -> Product:
        version_number = int((self._current_version(name) or "v0")[1:]) + 1
        while self._files.exists(path := f"{self.folder(name)}/v{version_number:08d}"):
            version_number += 1
        writer.save(path, file_format)
        metadata = {
            "format": file_format,
            "schema": schema.jsonValue(),
            "stamp": self._stamp,
            "notes": notes,
        }
        self._files.create_text(f"{path}/{_METADATA_FILE}", json.dumps(metadata))
        product = Product(self.spark, path, file_format, schema, notes)
        self._files.replace_text(f"{self.folder(name)}/{POINTER_FILE}", product.version)
        return product
