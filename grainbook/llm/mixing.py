"""Upsample and downsample documents so each source reaches its target share of words. Everything runs in the JVM.

At a sampling rate of 1.3, each document gets one copy, plus another with probability 0.3. Independent draws would miss
the target through sampling variance, so the fractional parts are rounded jointly using the pivotal method of Deville
and Tillé (Biometrika, 1998), with mass measured in words. Each step transfers mass between two documents until one is
selected or rejected, and the other carries over to the next step. Inclusion probabilities and total mass are preserved,
so each source ends within one document of its target. The steps run as a tree aggregation over small groups.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainbook.llm import corpus
from grainbook.operators.frames import union_all
from grainbook.operators.joins import lookup

# Each tree node has up to 2 ** NODE_BITS children, and each leaf holds up to roughly that many documents.
NODE_BITS = 7
# A single task assigns row numbers to at most 2 ** LANE_BITS duplicates of one row.
LANE_BITS = 20


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps source names to weights; unlisted sources get 0. A sequence is instead assigned cyclically to the
    sources in code point order, with the null source last. The mix targets ``total`` times the corpus word count,
    provided this is achievable with at most ``max_copies`` copies of each document.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    total: float = 1.5
    max_copies: int = 2
    seed: int = 0


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        return F.coalesce(
            *(
                F.when(name.eqNullSafe(key), float(value))
                for key, value in weights.items()
            ),
            F.lit(0.0)
        )
    source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.lit([float(value) for value in weights])[source_index % len(weights)]


def _compute_source_targets(units: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its current and target word counts, allocated by water-filling.

    Sources reach their caps in order of cap / weight. Treating each prefix of that order as capped gives the words per
    unit of weight left for the remaining sources. The maximum of these is the level at which no source exceeds its cap.
    """
    sources = (
        units.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumns(
            {
                "weight": _source_weight(config.weights),
                "cap": F.col("source_size") * config.max_copies,
            }
        )
    )
    asc_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    global_window = Window.partitionBy()
    capped_words = F.coalesce(
        F.sum("cap").over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    desc_window = Window.orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), F.desc("source")
    )
    level = F.try_divide(
        config.total * F.sum("source_size").over(global_window) - capped_words,
        F.sum("weight").over(desc_window),
    )
    target = F.least(
        F.col("cap"),
        F.col("weight") * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
    )
    return corpus.stored(
        sources.withColumn("level", level).select(
            "source", "documents", "source_size", target.alias("target")
        )
    )


def _pivotal_sample(candidates: Column, depth: int) -> Column:
    """Apply pivotal sampling to sorted (draw, unit, size, mass) structs; return selected units and the undecided one."""

    def apply_pivotal_step(acc: Column, candidate: Column) -> Column:
        pivot = acc["left"]
        mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            is_selected = mass >= recipient["size"]
            undecided = F.when(
                is_selected, donor.withField("mass", mass - recipient["size"])
            )
            selected = F.when(
                is_selected, F.concat(acc["won"], F.array(recipient["unit"]))
            ).otherwise(acc["won"])
            return F.struct(
                undecided.otherwise(recipient.withField("mass", mass)).alias("left"),
                selected.alias("won"),
            )

        # The pivot gains with probability loss / (gain + loss), so each unit's expected mass is unchanged.
        gain = F.least(pivot["size"] - pivot["mass"], candidate["mass"])
        loss = F.least(pivot["mass"], candidate["size"] - candidate["mass"])
        pivot_gains = (
            corpus.uniform(candidate["draw"], F.lit(depth)) * (gain + loss) < loss
        )
        return F.when(pivot_gains, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial = F.struct(
        candidates[0].alias("left"), F.array().cast("array<long>").alias("won")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial, apply_pivotal_step
    )


def _select_extra_copies(candidates: DataFrame, max_source_docs: int) -> DataFrame:
    """Select the units that get an extra copy from candidates with ``source``, ``draw``, ``size`` and ``mass``."""
    undecided = candidates.select(
        "source", F.struct("draw", "unit", "size", "mass").alias("left")
    )
    selected = []
    for depth in reversed(
        range(max(max_source_docs - 1, 1).bit_length() // NODE_BITS + 1)
    ):
        node_id = F.pmod("left.draw", F.lit(1 << (NODE_BITS * depth)))
        nodes = undecided.groupBy("source", node_id).agg(
            F.sort_array(F.collect_list("left")).alias("entrants")
        )
        undecided = corpus.stored(
            nodes.select(
                "source", F.inline(F.array(_pivotal_sample(F.col("entrants"), depth)))
            )
        )
        selected.append(undecided.select(F.explode("won").alias("unit")))
    remaining = undecided.select("left.*")
    return union_all(
        [
            *selected,
            remaining.filter(
                corpus.uniform("draw") * F.col("size") < F.col("mass")
            ).select("unit"),
        ]
    )


def _with_sampling_hashes(units: DataFrame) -> DataFrame:
    """Give each unit a distinct sampling hash by numbering duplicate rows. The hashes don't depend on partitioning."""
    salted_key = ["identity", "lane"]
    salted = units.withColumn("lane", F.shiftright("unit", LANE_BITS))
    running_count = F.sum("count").over(Window.partitionBy("identity").orderBy("lane"))
    end_offsets = (
        salted.groupBy(salted_key)
        .count()
        .select(*salted_key, running_count.alias("end"))
    )
    dup_index = F.col("end") - F.row_number().over(
        Window.partitionBy(salted_key).orderBy("unit")
    )
    return salted.join(end_offsets, salted_key).select(
        "source", "unit", "size", F.xxhash64("identity", dup_index).alias("draw")
    )


def _with_copy_counts(
    docs: DataFrame, passthrough_col: Column, config: MixConfig
) -> DataFrame:
    units = corpus.stored(
        corpus.repartition_if_small(docs).select(
            passthrough_col,
            # Wrap the source in a struct for a null-safe join key: structs match even when their fields are null.
            F.struct(F.col("source").alias("name")).alias("source"),
            F.size(corpus.words()).cast("long").alias("size"),
            F.xxhash64(
                F.lit(config.seed), corpus.doc_id(), "source", corpus.text()
            ).alias("identity"),
            F.monotonically_increasing_id().alias("unit"),
        )
    )
    targets = _compute_source_targets(units, config)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    hashed_units = corpus.stored(_with_sampling_hashes(units))
    candidates = (
        lookup(hashed_units, targets, "source")
        .withColumn("mass", rate % 1 * F.col("size"))
        .filter("mass > 0")
    )
    extra_copies = _select_extra_copies(
        candidates, targets.agg(F.max("documents")).first()[0] or 0
    ).withColumn("extra", F.lit(1))
    plan = lookup(units, targets, "source").join(extra_copies, "unit", "left")
    return plan.withColumn("copies", F.floor(rate) + F.coalesce("extra", F.lit(0)))


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` and ``copies``.

    Rows with a null source are treated as one source. Documents without words get no copies. Duplicate rows are sampled
    individually. The result is deterministic for the same rows and config. Other columns are ignored.
    """
    plan = _with_copy_counts(
        docs, F.struct(corpus.doc_id(), "source").alias("row"), config
    )
    return corpus.restored(plan, "size", "source_size", "target", "copies")


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row of ``docs``, with all its columns, repeated according to the copy counts from ``plan_mix``."""
    plan = _with_copy_counts(docs, corpus.row_struct(), config)
    return corpus.restored(
        plan.select(
            F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")
        )
    )
