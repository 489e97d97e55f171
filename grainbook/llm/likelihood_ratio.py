"""Classify documents by the likelihood ratio of their words in trusted text versus the raw corpus.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023). Unigrams and bigrams
are hashed into a fixed number of buckets, and each corpus is modeled as a multinomial over the buckets. Everything runs
in the JVM. Fitting shuffles one count per bucket per task, a hash of each trusted text, and the trusted texts that may
be duplicates. Scoring requires no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainbook.llm import corpus
from grainbook.operators.frames import with_column_once

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 5
_MIN_WORDS = 10
_MIN_LOG_RATIO = -0.3
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _hash_pairs(left: str, right: str, offset: int) -> Column:
    """Hash each pair ``(left[i], right[i + offset])`` from two array columns."""
    n_pairs = F.greatest(F.size(right) - offset, F.lit(0))
    return F.zip_with(
        F.slice(left, 1, n_pairs),
        F.slice(right, offset + 1, n_pairs),
        lambda a, b: F.xxhash64(a, b),
    )


def _with_ngrams(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    return (
        docs.select(*passthrough_cols, corpus.words())
        .withColumn("unigrams", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("bigrams", _hash_pairs("unigrams", "unigrams", 1))
    )


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts, adding a ``content`` hash and ``copies`` count. Only possible duplicates are shuffled."""
    texts = docs.select(corpus.content(), corpus.text())
    duplicate_hashes = corpus.stored(
        texts.groupBy("content").count().filter("count > 1").select("content")
    )
    may_be_duplicate = corpus.bitmap_prefilter(duplicate_hashes, F.col("content"))
    deduplicated = (
        texts.filter(may_be_duplicate)
        .groupBy("content", "text")
        .agg(F.count("*").alias("copies"))
    )
    return (
        texts.filter(~may_be_duplicate)
        .withColumn("copies", F.lit(1))
        .unionByName(deduplicated)
    )


def _bucket_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """Count n-grams (``grams``) per text and ``bucket`` by run-length encoding each text's sorted bucket IDs."""
    bucket_ids = F.transform(
        F.concat("unigrams", "bigrams"), lambda ngram: F.pmod(ngram, buckets)
    )
    sorted_ids = F.col("ordered")
    size = F.size("ordered")
    run_bounds = F.filter(
        F.sequence(F.lit(0), size),
        lambda i: ~F.get(sorted_ids, i).eqNullSafe(F.get(sorted_ids, i - 1)),
    )
    n_runs = F.greatest(F.size("bounds") - 1, F.lit(0))
    runs = F.zip_with(
        F.slice("bounds", 1, n_runs),
        F.slice("bounds", 2, n_runs),
        lambda start, stop: F.struct(
            sorted_ids[start].alias("bucket"), (stop - start).alias("grams")
        ),
    )
    return (
        _with_ngrams(texts, F.col("content"), F.col("copies"))
        .withColumn("ordered", F.sort_array(bucket_ids))
        .withColumn("bounds", run_bounds)
        .select("content", "copies", F.inline(runs))
    )


def _fit_threshold(
    trusted: DataFrame, bucket_stats: DataFrame, buckets: int
) -> DataFrame:
    """Fit a scalar threshold by raising -0.3 towards the lowest leave-one-out log ratio of any trusted text.

    Each text is held out together with its duplicates. Given n trusted texts, a new text from the same distribution
    falls below that minimum with probability at most about 1 / (n + 1). The threshold therefore moves (n - 1) / (n + 1)
    of the way, and not at all for n <= 1. It also leaves a margin: a fraction of the lowest text's gain over the floor
    (the log ratio of an n-gram absent from all trusted texts). That fraction is the squared share of the trusted counts
    in the model, since the gap between good and bad texts grows with the weight of those counts.
    """
    text_counts = _bucket_counts(_distinct_texts(trusted), buckets).withColumn(
        "own", F.col("copies") * F.col("grams")
    )
    held_out_gain = F.log1p(
        (F.col("trusted") - F.col("own")) / (buckets * F.col("raw_share"))
    )
    mean_gain = F.sum(F.col("own") * held_out_gain) / F.sum("own")
    by_text = text_counts.join(F.broadcast(bucket_stats), "bucket").groupBy(
        "content", "n_trusted"
    )
    gains = by_text.agg(
        F.when(F.sum("grams") >= 2 * _MIN_WORDS - 1, mean_gain).alias("gain")
    )
    n_texts = F.count("gain")
    total_ngrams = F.max("n_trusted")
    lower_bound = F.min("gain") * (
        1 - F.pow(total_ngrams / (total_ngrams + buckets), 2)
    ) - F.log1p(total_ngrams / buckets)
    return gains.agg(
        _MIN_LOG_RATIO
        + F.greatest(lower_bound - _MIN_LOG_RATIO, F.lit(0.0))
        * (n_texts - 1)
        / (n_texts + 1)
    )


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, *, buckets: int = 1 << 18
) -> DataFrame:
    """Fit a one-row model: per-bucket ``log_ratios``, ln(trusted probability / raw probability), and ``min_log_ratio``.

    Raw counts use add-one smoothing. Trusted counts get the same total pseudocount, allocated by the raw distribution,
    so a small trusted corpus gives ratios near zero and an empty one gives zeros. Such ratios rarely reach -0.3, so the
    ``min_log_ratio`` threshold is raised from there as far as the trusted texts allow, using the same formula for any
    corpus size.
    """

    def count_by_bucket(docs: DataFrame, count_col: str) -> DataFrame:
        ngrams = _with_ngrams(corpus.repartition_if_small(docs)).select(
            F.explode(F.concat("unigrams", "bigrams")).alias("gram")
        )
        return ngrams.groupBy(F.pmod("gram", buckets).alias("bucket")).agg(
            F.count("*").alias(count_col)
        )

    counts = raw.sparkSession.range(buckets).toDF("bucket")
    counts = counts.join(count_by_bucket(raw, "raw"), "bucket", "left").join(
        count_by_bucket(trusted, "trusted"), "bucket", "left"
    )
    global_window = Window.partitionBy()
    raw_prob = (F.col("raw") + 1) / (F.sum("raw").over(global_window) + buckets)
    n_trusted = F.sum("trusted").over(global_window).alias("n_trusted")
    bucket_stats = corpus.stored(
        counts.fillna(0).select(
            "bucket", "trusted", n_trusted, raw_prob.alias("raw_share")
        )
    )
    trusted_prob = (F.col("trusted") + buckets * F.col("raw_share")) / (
        F.col("n_trusted") + buckets
    )
    entry = F.struct("bucket", F.ln(trusted_prob / F.col("raw_share")).alias("ratio"))
    ratios = bucket_stats.agg(
        F.sort_array(F.collect_list(entry))["ratio"].alias("log_ratios")
    )
    threshold = corpus.stored(
        _fit_threshold(trusted, bucket_stats, buckets).toDF("limit")
    )
    return corpus.stored(ratios.withColumn("min_log_ratio", threshold.scalar()))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, given a sorted array of (hash, start) structs."""
    n_pairs = F.greatest(F.size(windows) - 1, F.lit(0))
    duplicate_starts = F.zip_with(
        F.slice(windows, 1, n_pairs),
        F.slice(windows, 2, n_pairs),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["start"], b["start"])),
    )

    def add_window(acc: Column, start: Column) -> Column:
        new_words = F.least(start - acc["start"], F.lit(_REPEAT_WINDOW))
        return F.struct((acc["words"] + new_words).alias("words"), start.alias("start"))

    initial = F.struct(F.lit(0).alias("words"), F.lit(-_REPEAT_WINDOW).alias("start"))
    return F.aggregate(
        F.sort_array(F.flatten(F.array_compact(duplicate_starts))), initial, add_window
    )["words"]


def classify_by_likelihood_ratio(
    docs: DataFrame,
    log_ratios: DataFrame,
    *,
    min_log_ratio: float | None = None,
    min_words: int = _MIN_WORDS,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to every row of ``docs``, replacing columns with the same names.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words in five-word windows that occur more than once in the text
    - ``base_failed``: the text has too few words or too many repeated words
    - ``log_ratio``: the mean of ``log_ratios`` over the unigrams and bigrams; null if there are no words
    - ``kept``: ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio`` (default: the fitted threshold)

    These columns depend only on the text, so duplicate rows and texts get the same result. Null and empty texts have
    zero counts and are rejected.
    """
    windows = F.col("windows")
    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    features = (
        _with_ngrams(
            corpus.repartition_if_small(docs), corpus.row_struct(), corpus.text()
        )
        .withColumn("fourgrams", _hash_pairs("bigrams", "bigrams", 2))
        .withColumn("windows", _hash_pairs("fourgrams", "unigrams", 4))
        .withColumn("windows", F.when(has_repeats, F.sort_array(indexed_windows)))
        .withColumn(
            "lines",
            F.filter(
                F.split("text", "\n"), lambda line: line.rlike(corpus.WORD_PATTERN)
            ),
        )
        .withColumn("log_ratios", log_ratios.select("log_ratios").scalar())
    )
    ratios = F.col("log_ratios")
    log_ratio_sum = F.aggregate(
        F.concat("unigrams", "bigrams"),
        F.lit(0.0),
        lambda acc, ngram: acc + ratios[F.pmod(ngram, F.size(ratios)).cast("int")],
    )
    counts = (
        F.size("words"),
        F.length(F.concat_ws("", "words")),
        F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        F.size("lines") - F.size(F.array_distinct("lines")),
        F.coalesce(_count_repeated_words(windows), F.lit(0)),
    )
    metrics = F.struct(
        *(
            count.cast("long").alias(name)
            for name, count in zip(_METRIC_COLUMNS, counts)
        ),
        F.try_divide(log_ratio_sum, F.size("unigrams") + F.size("bigrams")).alias(
            "log_ratio"
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    threshold = (
        log_ratios.select("min_log_ratio").scalar()
        if min_log_ratio is None
        else min_log_ratio
    )
    classified = (
        with_column_once(features, "figures", metrics)
        .select("row", "figures.*")
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & F.coalesce(F.col("log_ratio") >= threshold, F.lit(False)),
        )
    )
    return corpus.restored(
        classified, *_METRIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )
