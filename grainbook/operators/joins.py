"""Join helpers with size-checked broadcasts and skew handling for hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainbook.operators.frames import summarize
from grainbook.sources.scratch import materialize

# A key is hot if it appears at least HOT_SAMPLE_HITS times in the sample, i.e. in roughly 10,000 or more input rows.
# Once the top 1,000 keys are excluded, no remaining key can account for much more than 0.1% of the rows.
HOT_SAMPLE_SHARE = 0.001
HOT_SAMPLE_HITS = 10
MAX_HOT_KEYS = 1000
MAX_HOT_BYTES = 32 << 20

# Target number of rows per key and salt block on each side of a many-to-many join.
BLOCK_ROWS = 1000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filtering and aggregation."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``. Materialize exploded rows first."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a filtered or aggregated large table so that joins are planned using its actual size."""
    return rows if fits_broadcast(rows) else materialize(rows)


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Materialize the rows and, if they are small enough to broadcast, coalesce to one partition to avoid shuffles."""
    materialized = materialize(rows)
    return materialized.coalesce(1) if fits_broadcast(materialized) else materialized


def prefilter_by_batch(table: DataFrame, batch: DataFrame, *on: str) -> DataFrame:
    """Filter a table to a batch's join keys when doing so avoids shuffling the whole table.

    Spark can't broadcast the preserved side of an outer join, so a small batch would otherwise shuffle a huge table.
    """
    keys = batch.select(*on).distinct()
    if fits_broadcast(keys) and not fits_broadcast(table):
        return table.join(F.broadcast(keys), list(on), "left_semi")
    return table


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: list[str], how: str
) -> DataFrame:
    aliased_keys = keys.selectExpr(*(f"{name} AS _key_{name}" for name in on))
    return rows.join(
        aliased_keys,
        F.expr(" AND ".join(f"{name} <=> _key_{name}" for name in on)),
        how,
    )


def semi_join(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows whose join key is in ``keys``, using null-safe equality."""
    return _filter_by_keys(rows, keys, on, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows whose join key is not in ``keys``, using null-safe equality."""
    return _filter_by_keys(rows, keys, on, "left_anti")


def _find_hot_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    key_counts = summarize(
        rows.select(*on).sample(HOT_SAMPLE_SHARE, seed=0), on, "count(*) AS _hits"
    )
    return materialize(
        key_counts.filter(f"_hits >= {HOT_SAMPLE_HITS}")
        .orderBy(F.desc("_hits"))
        .limit(MAX_HOT_KEYS)
    )


def _join_hot_keys(
    facts: DataFrame, dimension: DataFrame, hot: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Broadcast the hot keys' dimension rows if they are small; otherwise salt each key according to its frequency."""
    hot_dimension = materialize(dimension.join(hot, on))
    if estimate_size_bytes(hot_dimension) <= MAX_HOT_BYTES:
        return facts.join(F.broadcast(hot_dimension.drop("_hits")), on, how)
    num_salts = f"_hits DIV {HOT_SAMPLE_HITS}"
    partition_id = "CAST(spark_partition_id() AS bigint)"
    salted = facts.join(hot, on, "left").selectExpr(
        "*", f"coalesce({partition_id} % ({num_salts}), {partition_id}) AS _copy"
    )
    replicated = hot_dimension.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _copy"
    )
    return salted.join(replicated.hint("merge"), [*on, "_copy"], how).drop(
        "_hits", "_copy"
    )


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension with at most one row per key, handling skew; ``how`` is inner, left or full.

    A small dimension is broadcast, and facts small enough to broadcast need no skew handling. Otherwise the facts are
    sampled to detect hot keys, including null. Hot-key facts use a broadcast join, or a salted join if their dimension
    rows exceed ``MAX_HOT_BYTES``, and the remaining facts use a shuffle join. Sampling only affects the join strategy;
    the result always matches a plain join. The facts may be scanned three times, so they should be cheap to compute.
    """
    on = [on] if isinstance(on, str) else on
    if how != "full" and fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on, how)
    if fits_broadcast(facts):
        return facts.join(
            dimension if how == "full" else prefilter_by_batch(dimension, facts, *on),
            on,
            how,
        )

    hot = _find_hot_keys(facts, on)
    if hot.isEmpty():
        return facts.join(dimension, on, how)
    hot = F.broadcast(hot)
    non_hot_joined = anti_join(facts, hot, on).join(
        dimension.join(hot, on, "left_anti"), on, how
    )
    hot_joined = _join_hot_keys(
        semi_join(facts, hot, on),
        dimension,
        hot,
        on,
        "inner" if how == "inner" else "left",
    )
    return non_hot_joined.unionByName(hot_joined)


def salted_join(
    left: DataFrame, right: DataFrame, on: list[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    Rows of a skewed key are hashed into blocks by ID, and each pair of blocks is joined independently. Every matching
    pair of rows is still produced exactly once. Skewed keys with no match are dropped before the shuffle.
    """
    tagged_keys = left.selectExpr(*on, "true AS _is_left").unionByName(
        right.selectExpr(*on, "false AS _is_left")
    )
    block_counts = summarize(
        tagged_keys,
        on,
        f"ceil(count_if(_is_left) / {BLOCK_ROWS}) AS _left_blocks",
        f"ceil(count_if(NOT _is_left) / {BLOCK_ROWS}) AS _right_blocks",
    )
    skewed_keys = block_counts.filter("greatest(_left_blocks, _right_blocks) > 1")
    if skewed_keys.isEmpty():
        return left.join(right.hint("merge"), on)

    skewed_keys = materialize(skewed_keys)
    salted_key = [*on, "_left_block", "_right_block"]
    # Set the partition count explicitly; AQE would otherwise coalesce the partitions based on their small input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(
        rows: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        with_block_counts = lookup(rows, skewed_keys, on).fillna(
            1, ["_left_blocks", "_right_blocks"]
        )
        salted = with_block_counts.filter(f"_{other_side}_blocks > 0").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({id_col}), _{side}_blocks) AS _{side}_block",
            f"explode(sequence(0, _{other_side}_blocks - 1)) AS _{other_side}_block",
        )
        return salted.repartition(num_partitions, *salted_key)

    salted_left = salt_and_repartition(left, left_id, "left", "right")
    salted_right = salt_and_repartition(right, right_id, "right", "left")
    return salted_left.join(salted_right.hint("merge"), salted_key).drop(
        "_left_block", "_right_block"
    )
