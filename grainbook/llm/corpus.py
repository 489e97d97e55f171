"""Corpus readers, plus the column expressions and DataFrame helpers shared by all operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from grainbook.operators.joins import fits_broadcast, estimate_size_bytes
from grainbook.sources.folders import as_pattern
from grainbook.sources.scratch import materialize, materialize_outcome

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The bitmap prefilter allocates 32 bits per key, up to this many 64-bit cells.
MAX_SIEVE_CELLS = 1 << 20

_TASK_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default the Parquet writer checks its buffer sizes only every 100 rows, which is too late for multi-megabyte rows.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(as_pattern(f"{source}/documents.parquet"))


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(as_pattern(f"{source}/labels.parquet"))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def words() -> Column:
    return F.regexp_extract_all(text(), F.lit(WORD_PATTERN), 0).alias("words")


def content() -> Column:
    """Return a hash of the text, used with the id to distinguish documents with null or duplicate ids."""
    return F.xxhash64(text()).alias("content")


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def row_struct() -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def restored(rows: DataFrame, *result_names: str) -> DataFrame:
    """Unpack the ``row_struct`` columns and add the result columns, replacing any original of the same name."""
    result_columns = {name.lower(): F.col(name) for name in result_names}
    original_names = rows.schema["row"].dataType.names
    columns = [
        result_columns.pop(name.lower(), F.col("row").getField(name).alias(name))
        for name in original_names
    ]
    return rows.select(*columns, *result_columns.values())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, since text costs far more to process than to read."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = estimate_size_bytes(docs) // _TASK_BYTES + 1
    return (
        docs.repartition(min(num_tasks, num_cores))
        if 1 < num_tasks <= 2 * num_cores
        else docs
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each action's shuffle files when it ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and clean up the shuffle files."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, options)


def materialize_with_cleanup(
    spark: SparkSession,
    steps: Callable[[], DataFrame],
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of ``steps`` and clean up its intermediate tables and shuffle files."""
    with _eager_shuffle_cleanup(spark):
        return materialize_outcome(spark, steps, options)


def bitmap_prefilter(keys: DataFrame, value: Column) -> Column:
    """Return a predicate that is true whenever ``value`` is in ``keys``, without shuffling the filtered rows.

    ``keys`` must have a single column of the same type as ``value``. The filter is a bitmap of key hashes, with a false
    positive rate of about 3% that increases beyond two million keys.
    """
    num_cells = min(keys.count() // 2 + 1, MAX_SIEVE_CELLS)

    def locate_bit(key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftrightunsigned(key_hash, 58).cast("int"),
        )
        return F.pmod(key_hash, num_cells), mask

    empty_cells = keys.sparkSession.range(num_cells).selectExpr(
        "id AS cell", "0L AS bits"
    )
    cells = (
        empty_cells.union(keys.select(*locate_bit(keys[0])))
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = stored(
        cells.agg(
            F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"].alias(
                "bitmap"
            )
        )
    )
    cell_index, mask = locate_bit(value)
    return F.get(bitmap.scalar(), cell_index.cast("int")).bitwiseAND(mask) != 0


def _trusted_ids(labels: DataFrame) -> DataFrame:
    min_quality_by_id = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return min_quality_by_id.filter("quality = 1").select("doc_id")


def trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose labels all have ``quality`` 1.

    If the trusted ids are too large to broadcast, a bitmap prefilter drops most other documents before the shuffle.
    """
    trusted_ids = _trusted_ids(labels)
    id_string = F.col("doc_id").cast("string")
    id_types = [df.select("doc_id").schema[0].dataType for df in (docs, trusted_ids)]
    # Ids of other types can compare equal despite having different string representations.
    can_compare_as_strings = all(
        isinstance(dtype, IntegralType) for dtype in id_types
    ) or all(dtype == StringType() for dtype in id_types)
    if can_compare_as_strings and not fits_broadcast(trusted_ids):
        docs = docs.filter(bitmap_prefilter(trusted_ids.select(id_string), id_string))
    return docs.join(trusted_ids, "doc_id", "left_semi")


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return the documents for a deterministic sample of up to ``limit`` ids whose labels all have ``quality`` 1."""
    trusted_ids = _trusted_ids(labels).select("doc_id", uniform("doc_id").alias("draw"))
    # Downsample first to keep the top-k task small, regardless of the number of labels.
    candidate_ids = trusted_ids.filter(
        F.col("draw") < (2 * limit + 100) / max(trusted_ids.count(), 1)
    )
    sampled_ids = candidate_ids.orderBy("draw", "doc_id").limit(limit).select("doc_id")
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
