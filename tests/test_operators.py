"""Tests that operators match their naive equivalents and avoid skew when a hot key holds a third of the rows."""

import itertools
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainbook.operators import joins, pruning
from grainbook.operators.components import connected_components
from grainbook.operators.gaps import id_gaps
from grainbook.operators.joins import lookup, prefilter_by_batch, salted_join
from grainbook.operators.ordering import Ordering
from tests.support.compare import get_physical_plan, collect_tuples


@pytest.fixture
def shuffled(spark):
    """Disable automatic broadcast joins and AQE, and use 16 shuffle partitions so that skew is measurable."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def skewed(spark, hot: str = "0", rows: int = 90_000) -> DataFrame:
    """Build a DataFrame where the first third of the rows share a hot key and ``place`` grows cubically."""
    key_expr = f"if(id < {rows // 3}, {hot}, id % 5000)"
    ids_df = spark.range(0, rows, numPartitions=24)
    return ids_df.selectExpr(
        f"{key_expr} AS key", "id * id * id AS place", "id % 7 - 3 AS x"
    )


def largest_partition_share(rows: DataFrame) -> float:
    partition_ids = rows.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(
        count["counts"] for count in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("hot", ["0", "-1", "NULL"])
def test_lookup_with_matched_unmatched_or_null_hot_key(spark, shuffled, how, hot):
    fact_df = skewed(spark, hot)
    dim_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS label")
    result_df = lookup(fact_df, dim_df, "key", how)
    assert collect_tuples(result_df) == collect_tuples(fact_df.join(dim_df, "key", how))
    assert largest_partition_share(result_df) < 0.15


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_avoids_skew_when_hot_key_row_is_too_large_to_broadcast(
    spark, shuffled, monkeypatch, hot
):
    monkeypatch.setattr(joins, "MAX_HOT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_SAMPLE_SHARE", 0.01)
    fact_df = skewed(spark, hot)
    dim_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS label")
    result_df = lookup(fact_df, dim_df, "key")
    assert not re.search(
        r"BroadcastExchange\nInput .*label", get_physical_plan(result_df)
    )
    assert collect_tuples(result_df) == collect_tuples(
        fact_df.join(dim_df, "key", "left")
    )
    assert largest_partition_share(result_df) < 0.15


def test_key_range_predicate_excludes_widest_gaps(spark, monkeypatch):
    def get_matching_keys(*keys: int | None) -> list[int]:
        batch_df = spark.createDataFrame(list(zip(keys)), "id bigint")
        table_df = spark.range(-50, 50).union(batch_df).distinct()
        return [
            key
            for (key,) in collect_tuples(
                table_df.filter(pruning.key_range_predicate(batch_df, "id"))
            )
        ]

    assert get_matching_keys() == get_matching_keys(None) == []
    assert get_matching_keys(-(2**63), 7, 2**63 - 1) == [-(2**63), 7, 2**63 - 1]
    monkeypatch.setattr(pruning, "MAX_RANGES", 3)
    assert get_matching_keys(-30, -28, 0, None, 10, 13, 13) == [
        -30,
        -29,
        -28,
        0,
        10,
        11,
        12,
        13,
    ]


def test_small_batch_does_not_shuffle_large_table(spark):
    table_df = spark.range(5_000_000).selectExpr("id", "-id AS label")
    batch_df = spark.range(4_999_998, 5_000_001)
    assert (
        prefilter_by_batch(table_df, batch_df, "id").count() == 2
        and prefilter_by_batch(table_df, table_df, "id") is table_df
    )
    assert collect_tuples(lookup(batch_df, table_df, "id"), "label") == [
        (None,),
        (-4_999_999,),
        (-4_999_998,),
    ]


def test_salted_join_matches_plain_join_and_avoids_skew(spark, shuffled):
    left_df = skewed(spark, rows=12_000).selectExpr("key", "place AS a")
    right_df = skewed(spark, rows=12_000).selectExpr("key", "place AS b")
    is_sampled = "xxhash64(a, b) % 500 = 0"
    pairs_df = salted_join(left_df, right_df, ["key"], "a", "b").filter(is_sampled)
    assert collect_tuples(pairs_df) == collect_tuples(
        left_df.join(right_df, "key").filter(is_sampled)
    )
    assert largest_partition_share(pairs_df) < 0.35


def test_salted_join_drops_unmatched_hot_key(spark, shuffled):
    left_df = skewed(spark, hot="-1", rows=12_000).selectExpr("key", "place AS a")
    right_df = spark.range(5000).selectExpr("id AS key", "-id AS b")
    assert collect_tuples(
        salted_join(left_df, right_df, ["key"], "a", "b")
    ) == collect_tuples(left_df.join(right_df, "key"))


def test_lag_lead_and_running_total_match_window_functions(spark, shuffled):
    df = skewed(spark)
    ordering = Ordering.of(df, "place")
    operators = {
        "lag": ordering.with_previous,
        "lead": ordering.with_next,
        "sum": ordering.with_running_total,
    }
    for function, operator in operators.items():
        result_df = operator(df, ["key"], "x", "y")
        assert collect_tuples(result_df) == collect_tuples(
            df, "*", f"{function}(x) OVER (PARTITION BY key ORDER BY place)"
        )
        assert largest_partition_share(result_df) < 0.15


def test_values_at_ranks_with_many_ties(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id % 400) AS key", "if(id % 3 = 0, 7, id * 37 % 101) AS value"
    )
    result_df = Ordering.of(df, "value").values_at(
        df, ["key"], "array(1L, group_rows DIV 4 + 1, group_rows)"
    )
    expected = []
    for key, group in itertools.groupby(collect_tuples(df), lambda row: row[0]):
        values = [value for _, value in group]
        ranks = sorted({1, len(values) // 4 + 1, len(values)})
        expected += [(key, len(values), rank, values[rank - 1]) for rank in ranks]
    assert collect_tuples(result_df) == expected


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(3000), 3000)
    star = [(5000, leaf) for leaf in range(5001, 6500)]
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(chain), *star, *star[:9], (-1, -1)], "a bigint, b bigint"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("vertex"), F.count("*"))
        .drop("component")
    )
    assert collect_tuples(components_df) == [(-1, 1), (0, 3000), (5000, 1500)]


def test_id_gaps_within_and_across_bitmap_words_and_ranges(spark):
    rng = random.Random(0)
    groups = {
        "single": [5],
        "dense": list(range(-130, 130)),
        "tied": [0, 3, 6, 63, 120, 177],
        "in one word": [1, 3, 7, 11, 12],
        "sparse": sorted(
            {
                rng.randrange(-(2**bits), 2**bits)
                for bits in range(2, 62)
                for _ in range(9)
            }
        ),
        "at the ends": [-(2**63), -(2**63) + 2, -5, 7, 2**63 - 3, 2**63 - 1],
    }
    expected = []
    for name, ids in groups.items():
        gaps = [
            (high - low - 1, low + 1)
            for low, high in itertools.pairwise(ids)
            if high - low > 1
        ]
        largest_gap = max(gaps, key=lambda gap: gap[0], default=(0, None))
        expected.append((name, len(ids), ids[0], ids[-1], len(gaps), *largest_gap))
    rows = [(name, value) for name, ids in groups.items() for value in ids]
    assert collect_tuples(
        id_gaps(spark.createDataFrame(rows, "name string, id bigint"), "name")
    ) == sorted(expected)
