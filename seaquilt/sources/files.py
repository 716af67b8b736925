"""Lightweight file operations on any file system that Spark can access."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for listings and small text files. Data is read through Spark."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, in the form Spark's readers list it."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or an empty list if it is missing."""
        fs, hadoop_path = self._resolve(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        fs, temp_path = self._draft(path, text)
        if not fs.rename(temp_path, self._path_class(path)):
            raise OSError(f"could not create {path}")

    def replace_text(self, path: str, text: str) -> None:
        """Like :meth:`create_text`, but allow overwriting. Readers never see a partial write."""
        fs, temp_path = self._draft(path, text)
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._settings
        )
        file_context.rename(
            *map(fs.makeQualified, (temp_path, self._path_class(path))), options
        )

    def _draft(self, path: str, text: str) -> tuple[JavaObject, JavaObject]:
        fs, temp_path = self._resolve(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return fs, temp_path

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
