"""Remove lines repeated across many pages of a site, such as menus, banners and footers. Runs entirely in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainbook.llm import corpus
from grainbook.operators.frames import with_column_once
from grainbook.operators.joins import lookup, materialize_for_join

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Map and array lookups are linear scans in Spark, so a site's line hashes are split into this many small buckets.
_LISTS_PER_SITE = 256


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it appears on more than ``max_ratio`` of a site's pages.

    It must also appear on at least ``min_pages`` pages; otherwise every line of a small site would be removed.
    """

    max_ratio: float = 0.1
    min_pages: int = 3

    def __post_init__(self):
        if not 0 < self.max_ratio <= 1:
            raise ValueError("max_ratio must be above 0 and at most 1")


def host_of(url: Column | str) -> Column:
    """Return the lowercase host of a URL for use as a ``site``, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _line_hash(line: Column) -> Column:
    """Hash a line, ignoring leading and trailing whitespace. Return null for blank lines."""
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _boilerplate_by_site(pages: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return one row of bucketed line hashes per site that has boilerplate.

    Each row has fewer hashes than the site's mean number of lines per page divided by ``max_ratio``.
    """
    distinct_hashes = F.array_compact(
        F.array_distinct(F.transform("lines", _line_hash))
    )
    # Append a null sentinel to each page so that the same aggregation also counts the site's pages.
    page_lines = pages.select(
        "site",
        F.explode(F.array_append(distinct_hashes, F.lit(None).cast("long"))).alias(
            "line"
        ),
    )
    counts = corpus.stored(
        page_lines.groupBy("site", "line")
        .count()
        .filter(F.col("count") >= rule.min_pages)
    )
    site_totals = materialize_for_join(
        counts.filter("line IS NULL").select("site", F.col("count").alias("total"))
    )
    return corpus.stored(
        lookup(counts.filter("line IS NOT NULL"), site_totals, "site", "inner")
        .filter(F.col("count") / F.col("total") > rule.max_ratio)
        .groupBy("site", F.pmod("line", _LISTS_PER_SITE).alias("list"))
        .agg(F.collect_list("line").alias("hashes"))
        .groupBy("site")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("list", "hashes"))).alias(
                "boilerplate"
            )
        )
    )


def _remove_boilerplate_lines(
    docs: DataFrame, site: Column | str, rule: BoilerplateRule
) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe: structs match even if their fields are null.
    site_key = F.named_struct(F.lit("name"), site).alias("site")
    pages = docs.select(
        corpus.row_struct(), site_key, F.split("text", "\n").alias("lines")
    )

    def should_keep(line: Column) -> Column:
        bucket = F.try_element_at(
            "boilerplate", F.pmod(_line_hash(line), _LISTS_PER_SITE)
        )
        return ~F.coalesce(F.array_contains(bucket, _line_hash(line)), F.lit(False))

    joined = lookup(pages, _boilerplate_by_site(pages, rule), "site")
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in ("lines", "kept")
    )
    return with_column_once(joined, "kept", F.filter("lines", should_keep)).withColumns(
        {
            "text": F.array_join("kept", "\n"),
            "n_lines": n_lines,
            "n_dropped": n_lines - n_kept,
        }
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    rule: BoilerplateRule = BoilerplateRule(),
    *,
    counts: bool = False
) -> DataFrame:
    """Return every row of ``docs`` with its site's boilerplate lines removed from ``text``.

    Text is split on line feeds and lines are compared after trimming whitespace; blank lines are kept. A line counts
    once per page, and every occurrence of a boilerplate line on the site is removed. Each row counts as a page,
    including duplicates, and rows with a null site are grouped as one site. Null and empty texts count as pages and
    are left unchanged.

    Other columns are preserved. If ``counts`` is set, ``n_lines`` (before removal) and ``n_dropped`` are added or
    replaced.
    """
    return corpus.restored(
        _remove_boilerplate_lines(docs, site, rule),
        "text",
        *(["n_lines", "n_dropped"] if counts else [])
    )
