"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration merges every
vertex into its neighbour with the lowest hash, which removes a constant fraction of the vertices for any graph shape.
A chain of n vertices takes about log n iterations, each on a smaller graph than the last. Only the first iteration
ranks by vertex id instead of hash, so that stars centred on their lowest vertex contract in one step.
"""

from pyspark.sql import DataFrame

from grainbook.operators.frames import summarize
from grainbook.operators.joins import fits_broadcast, lookup, materialize_compactly
from grainbook.sources.scratch import materialize


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each vertex's merge target: the lowest-ranked of the vertex and its neighbours."""

    def rank_sql(vertex: str) -> str:
        return f"xxhash64({seed}, {vertex})" if seed else vertex

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS vertex",
        f"if({rank_sql('a')} < {rank_sql('b')}, a, b) AS lowest",
    )
    return summarize(
        candidates, ["vertex"], f"min_by(lowest, {rank_sql('lowest')}) AS merged"
    )


def contract_vertices(
    df: DataFrame, column: str, merge_targets: DataFrame
) -> DataFrame:
    """Replace each vertex in ``column`` with its ``merged`` target, leaving unmatched vertices unchanged."""
    joined_df = lookup(df, merge_targets.withColumnRenamed("vertex", column), column)
    contracted_df = joined_df.selectExpr(
        *(f"coalesce(merged, {c}) AS {c}" if c == column else c for c in df.columns)
    )
    return (
        contracted_df if fits_broadcast(merge_targets) else materialize(contracted_df)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the edges ``(a, b)`` with its ``component``, identified by a representative vertex."""
    edges = materialize_compactly(edges.select("a", "b"))
    merge_targets = materialize(_choose_merge_targets(edges, seed=0))
    components = merge_targets.withColumnRenamed("merged", "component")
    iteration = 1
    while True:
        edges = contract_vertices(
            contract_vertices(edges, "a", merge_targets), "b", merge_targets
        )
        edges = materialize_compactly(edges.filter("a != b").distinct())
        if edges.isEmpty():
            return components
        merge_targets = materialize(_choose_merge_targets(edges, seed=iteration))
        components = contract_vertices(components, "component", merge_targets)
        iteration += 1
