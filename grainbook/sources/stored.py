"""Parquet output tables with atomic, crash-safe writes.

Every write is a regular Spark write to a new numbered directory (a "part") under the table path::

    harvests/part=00000001-full/
    harvests/part=00000002-delta-<label>/

A part is committed once Spark writes its ``_SUCCESS`` marker. The table consists of the latest ``full`` snapshot plus
all later ``delta`` parts. As a result, writes are atomic, a job can read the table it is overwriting, and the cost of
a merge scales with the changes rather than the table size. Labeled writes are idempotent: retrying one, as a
restarted job does, is a no-op. Parts are never deleted, and each table supports only one writer at a time.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from grainbook.operators.joins import (
    lookup,
    prefilter_by_batch,
    estimate_size_bytes,
    anti_join,
)
from grainbook.operators.latest import latest_per_key
from grainbook.sources import folders

# Compact every COMPACT_EVERY deltas, provided they make up at least COMPACTION_THRESHOLD of the table's size.
COMPACT_EVERY = 50
COMPACTION_THRESHOLD = 0.2

_COMPACTION_LABEL = "compacted"
_DELETED_COLUMN = "_deleted"
_METADATA_FIELDS = (
    StructField(_DELETED_COLUMN, BooleanType()),
    StructField("part", StringType()),
)


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: files are partitioned by ``column``, which is derived from ``expression``.

    ``schema`` is the full table schema, needed because an empty partitioned write leaves no file to infer it from.
    """

    column: str
    expression: str
    schema: str


@dataclass(frozen=True)
class _Part:
    path: str
    number: int
    is_full: bool
    label: str

    @classmethod
    def at(cls, path: str) -> "_Part":
        number, kind, *label = path.rpartition("/part=")[2].split("-", 2)
        return cls(path, int(number), kind == "full", "".join(label))


class StoredTable:
    """A table that is updated by full overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: tuple[str, ...] = (),
        partitioning: Partitioning | None = None,
        **write_options: str,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partitioning = partitioning
        self._write_options = write_options | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        self._schema = StructType.fromDDL(partitioning.schema) if partitioning else None
        self._known_parts: list[_Part] | None = None
        self._last_number: int | None = None

    def exists(self) -> bool:
        return bool(self._parts())

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(part.label == label for part in self._parts())

    def load_number(self) -> int:
        """Return a version number that changes if and only if the table's contents are replaced."""
        load_numbers = (
            part.number
            for part in self._parts()
            if part.is_full and not part.label.startswith(_COMPACTION_LABEL)
        )
        return max(load_numbers, default=0)

    def read(self, keys: Column | str = "true") -> DataFrame:
        """Read the rows whose key satisfies the ``keys`` predicate."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self._combine(*self._live_parts(), keys).selectExpr(*self._schema.names)

    def read_or_empty(
        self, template_df: DataFrame, keys: Column | str = "true"
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
        return self.read(keys) if self.exists() else template_df.limit(0)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._rows_of(self._write(rows, "full", label))

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist yet."""
        if not self.exists():
            self._write(rows, "full", None)

    def compact(self) -> None:
        """Compact the deltas into a full snapshot of evenly sized files, sorted by key, to speed up later reads."""
        base, deltas = self._live_parts()
        if len(base + deltas) > 1:
            compacted_df = (
                self.read().orderBy(*self.key)
                if self.key
                else self.read().hint("rebalance")
            )
            self._write(
                compacted_df, "full", f"{_COMPACTION_LABEL}-{deltas[-1].number}"
            )

    def superseded_folders(self) -> list[str]:
        """Return the part directories that reads no longer use.

        An operator may delete their Parquet files once all jobs using the table have completed. Their ``_SUCCESS``
        markers must be retained, because they record which writes were committed.
        """
        base, _ = self._live_parts()
        return [
            part.path for part in self._parts() if base and part.number < base[0].number
        ]

    def _parts(self) -> list[_Part]:
        """Return the committed parts. Readers list them on every call; the single writer caches them."""
        if self._known_parts is not None:
            return self._known_parts
        markers = folders.glob_paths(self.spark, self.path, "part=*/_SUCCESS")
        return [_Part.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def _next_number(self) -> int:
        """Allocate the next part number, never reusing that of a directory left by an interrupted write."""
        if self._last_number is None:
            part_paths = folders.glob_paths(self.spark, self.path, "part=*")
            self._last_number = max(
                (_Part.at(path).number for path in part_paths), default=0
            )
        self._last_number += 1
        return self._last_number

    def _live_parts(self) -> tuple[list[_Part], list[_Part]]:
        """Return the latest full snapshot, if any, and the deltas written after it."""
        parts = self._parts()
        base = [part for part in parts if part.is_full][-1:]
        return base, [
            part for part in parts if not base or part.number > base[0].number
        ]

    def _combine(
        self, base: list[_Part], deltas: list[_Part], keys: Column | str
    ) -> DataFrame:
        return self._scan(base + deltas).filter(keys)

    def _scan(self, parts: list[_Part]) -> DataFrame:
        paths = [folders.as_pattern(part.path) for part in parts]
        if self._schema is None:
            self._schema = (
                self.spark.read.parquet(paths[-1]).drop(_DELETED_COLUMN).schema
            )
        reader = self.spark.read.schema(StructType([*self._schema, *_METADATA_FIELDS]))
        return reader.option("basePath", self.path).parquet(*paths)

    def _rows_of(self, part: _Part) -> DataFrame:
        return self._scan([part]).selectExpr(*self._schema.names)

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> _Part:
        if label is not None and not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"The label {label!r} must consist of letters, digits, '_', '.' and '-'"
            )
        self._known_parts = self._parts()
        for part in self._known_parts:
            if part.label == label:
                return part

        if self._partitioning:
            partition_column = self._partitioning.column
            writer = rows.withColumn(
                partition_column, F.expr(self._partitioning.expression)
            ).write.partitionBy(partition_column)
        else:
            self._schema = StructType(
                [field for field in rows.schema if field.name != _DELETED_COLUMN]
            )
            writer = rows.write
        path = f"{self.path}/part={self._next_number():08d}-{kind}" + (
            f"-{label}" if label else ""
        )
        writer.options(**self._write_options).parquet(path)
        self._known_parts.append(_Part.at(path))
        return self._known_parts[-1]

    def _add_delta(self, rows: DataFrame, label: str | None) -> _Part:
        delta_part = self._write(rows, "delta", label)
        base, deltas = self._live_parts()
        if deltas and len(deltas) % COMPACT_EVERY == 0:
            if estimate_size_bytes(
                self._scan(deltas)
            ) >= COMPACTION_THRESHOLD * estimate_size_bytes(self._scan(base + deltas)):
                self.compact()
        return delta_part


class AppendOnlyTable(StoredTable):
    """An append-only table: rows are immutable once written."""

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        return self._rows_of(self._add_delta(rows, label))

    def highest(self, column: str) -> int | None:
        """Return the maximum value of ``column``, or None if the table has no rows."""
        return self.read().agg(F.max(column)).first()[0] if self.exists() else None

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table yet. ``rows`` must have unique keys.

        Keys increase over time, so filtering on the batch's key range lets Parquet skip most of a large log.
        """
        if not self.exists():
            return rows
        (key,) = self.key
        min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
        existing_keys_df = prefilter_by_batch(
            self.read().filter(F.col(key).between(min_key, max_key)), rows, key
        ).selectExpr(key, "true AS _is_held")
        # Use an outer join because Spark may push an anti-join below the upstream deduplication.
        return (
            rows.join(existing_keys_df, key, "left")
            .filter("_is_held IS NULL")
            .select(*rows.columns)
        )

    def first_deliveries(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows from an at-least-once feed by key, and drop keys that are already in the table."""
        return self.unseen(rows.dropDuplicates(self.key))


class KeyedTable(StoredTable):
    """A merge-on-read table: a later row or tombstone supersedes all earlier rows with the same key."""

    def upsert(
        self, rows: DataFrame, delete_if: str | None = None, label: str | None = None
    ) -> None:
        """Upsert ``rows``, one per key. ``delete_if`` names a boolean column that flags deletes and is not stored."""
        flagged_df = (
            rows.withColumnRenamed(delete_if, _DELETED_COLUMN)
            if delete_if
            else rows.withColumn(_DELETED_COLUMN, F.lit(False))
        )
        self._add_delta(flagged_df, label)

    def exchange(
        self, old: DataFrame, new: DataFrame, label: str | None = None
    ) -> None:
        """Atomically delete the keys in ``old`` and upsert the rows in ``new``."""
        tombstones_df = anti_join(old.select(*self.key), new, self.key).withColumn(
            _DELETED_COLUMN, F.lit(True)
        )
        self._add_delta(
            new.withColumn(_DELETED_COLUMN, F.lit(False)).unionByName(
                tombstones_df, allowMissingColumns=True
            ),
            label,
        )

    def _combine(
        self, base: list[_Part], deltas: list[_Part], keys: Column | str
    ) -> DataFrame:
        if not deltas:
            return self._scan(base).filter(keys)
        changes_df = self._scan(deltas).filter(keys)
        latest_df = (
            latest_per_key(changes_df, self.key, "part")
            if len(deltas) > 1
            else changes_df
        )
        upserts_df = latest_df.filter(f"NOT {_DELETED_COLUMN}")
        return (
            self._untouched(self._scan(base).filter(keys), changes_df).unionByName(
                upserts_df
            )
            if base
            else upserts_df
        )

    def _untouched(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return anti_join(base_df, changes_df, self.key)


class NonUniqueKeyedTable(KeyedTable):
    """A keyed table loaded without constraints: keys are never null but may be heavily duplicated."""

    def _untouched(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.selectExpr(
            *self.key, "true AS _is_touched"
        ).distinct()
        return (
            lookup(base_df, changed_keys_df, self.key)
            .filter("_is_touched IS NULL")
            .drop("_is_touched")
        )
