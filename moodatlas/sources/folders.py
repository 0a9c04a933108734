"""Output directory helpers for any Hadoop file system: safe overwrites, listings and JSON metadata files."""

import json
import re
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from moodatlas.session import run_concurrently

_MANIFEST_FILE = "_tables.json"
_COMPLETION_MARKER_FILE = "_stored.json"
# Matches the files and subdirectories that Spark writers create in an output directory.
_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*,*=*}"


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark, self._jvm = spark, spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path_type(self.path or "/"))

    def holder(self) -> "Folder":
        """Return this directory, or the parent directory if the path is a file or glob pattern."""
        path = self._path_type(self.path or "/")
        return (
            self
            if self._files.isDirectory(path)
            else Folder(self._spark, path.getParent().toString() or ".")
        )

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_uri, other_uri = (
            f._files.makeQualified(f._path_type(f.path or "/")).toString() + "/"
            for f in (self, other)
        )
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def write_note(self, filename: str, metadata: dict) -> None:
        """Write a small JSON metadata file."""
        stream = self._files.create(self._path_type(f"{self.path}/{filename}"), True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self, filename: str) -> dict | None:
        """Read a small JSON metadata file, returning None if it is missing or truncated."""
        path = self._path_type(f"{self.path}/{filename}")
        if self.is_file() or not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return (
            self._files.globStatus(self._path_type(f"{escaped_path}/{pattern}")) or []
        )


def create_writer(df: DataFrame, path: str, overwrite: bool = False) -> DataFrameWriter:
    """Create a writer that fails if ``path`` exists, unless ``overwrite`` is set.

    Only directories that look like previous Spark output can be overwritten, so a mistyped path
    cannot delete unrelated files.
    """
    folder = Folder(df.sparkSession, path)
    if overwrite and (
        folder.is_file() or folder.count("*") > folder.count(_OUTPUT_GLOB)
    ):
        raise FileExistsError(
            f"{path} holds more than earlier output and will not be replaced."
        )
    mode = "overwrite" if overwrite else "errorifexists"
    return df.write.mode(mode).option("partitionOverwriteMode", "static")


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables as Parquet under ``output_dir``, overwriting previous output, and read them back.

    The manifest is marked unfinished before writing and finished afterwards, so :func:`read_tables`
    never returns a mix of tables from two runs.
    """
    spark = next(iter(tables.values())).sparkSession
    mark_unfinished(spark, output_dir)

    def write_table(name: str) -> None:
        create_writer(tables[name], f"{output_dir}/{name}", overwrite=True).parquet(
            f"{output_dir}/{name}"
        )

    run_concurrently(spark, [partial(write_table, name) for name in tables])
    schemas = {name: df.schema.toDDL() for name, df in tables.items()}
    Folder(spark, output_dir).write_note(
        _MANIFEST_FILE, {"finished": True, "tables": schemas}
    )
    return read_tables(spark, output_dir)


def mark_unfinished(spark: SparkSession, output_dir: str) -> None:
    """Mark the manifest unfinished to tell readers that the tables are about to be overwritten."""
    Folder(spark, output_dir).write_note(_MANIFEST_FILE, {"finished": False})


def write_tables_if_requested(
    tables: dict[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Write and read back the tables if ``output_dir`` is set; otherwise return them unevaluated."""
    return write_tables(tables, output_dir) if output_dir else tables


def read_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the tables from a completed :func:`write_tables` call."""
    manifest = Folder(spark, output_dir).read_note(_MANIFEST_FILE)
    if not manifest or not manifest["finished"]:
        raise FileNotFoundError(f"{output_dir} holds no finished set of tables.")
    return {
        name: spark.read.schema(schema).parquet(f"{output_dir}/{name}")
        for name, schema in manifest["tables"].items()
    }


def read_or_build_table(
    spark: SparkSession, cache_dir: str, build_table: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table cached in ``cache_dir``, building and writing it first if no complete copy exists."""
    folder = Folder(spark, cache_dir)
    if (marker := folder.read_note(_COMPLETION_MARKER_FILE)) is None:
        marker = {"folder": uuid.uuid4().hex}
        build_table().write.parquet(f"{cache_dir}/{marker['folder']}")
        folder.write_note(_COMPLETION_MARKER_FILE, marker)
    return spark.read.parquet(f"{cache_dir}/{marker['folder']}")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and modification times of the files under ``paths`` without reading their content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    digest_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return files.selectExpr(digest_expr).first()[0]
