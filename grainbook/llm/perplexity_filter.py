"""Filter out documents with unusually high perplexity for their language, using a model trained on trusted text.

Based on Wenzek et al., "CCNet: Extracting High Quality Monolingual Datasets from Web Crawl Data" (LREC 2020).
Perplexity varies by language, if only because the amount of trusted text does, so quantiles are computed per language.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainbook.llm import corpus
from grainbook.llm.kneser_ney import KneserNeyModel, log_perplexities, train_kneser_ney
from grainbook.operators.joins import lookup

# Perplexities are rounded up into log-scale bins, so that each task shuffles a small histogram per language for the
# quantile instead of one value per document.
BINS_PER_DECADE = 1000

# Smoothing pseudo-count. A short text can have high perplexity by chance, so each text is evaluated as if it had this
# many extra tokens of typical perplexity.
BENEFIT_OF_THE_DOUBT = 10


def train_on_trusted(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int | None = None,
    order: int = 3
) -> KneserNeyModel:
    """Train a Kneser-Ney model on all documents labelled as good.

    To hold some out for evaluation, set ``max_documents`` to limit the number of document ids sampled.
    """
    trusted_docs = (
        corpus.trusted(docs, labels)
        if max_documents is None
        else corpus.sample_trusted_documents(docs, labels, max_documents)
    )
    return train_kneser_ney(trusted_docs, order=order)


def _quantiles_by_language(scored: DataFrame, quantile: float) -> DataFrame:
    binned_quantile = F.percentile(
        F.ceil(F.col("log_perplexity") * BINS_PER_DECADE), quantile
    )
    return scored.groupBy("language").agg(
        F.pow(10.0, binned_quantile / BINS_PER_DECADE).alias("quantile")
    )


def _apply_perplexity_thresholds(
    docs: DataFrame,
    passthrough_col: Column,
    model: KneserNeyModel,
    quantile: float,
    tolerance: float,
    max_repetition: float,
) -> DataFrame:
    # Wrap the join keys in structs to make the joins null-safe.
    scores = log_perplexities(docs, model).selectExpr(
        "struct(doc_id, content) AS key", "*"
    )
    join_key = F.struct(corpus.doc_id(), corpus.content()).alias("key")
    language = F.struct("lang").alias("language")
    scored = docs.select(passthrough_col, join_key, language).join(scores, "key")

    held_out = scored.join(model.texts, "content", "left_anti")
    deduplicated = held_out.groupBy("language", "family").agg(
        F.max("log_perplexity").alias("log_perplexity")
    )
    quantiles = corpus.stored(
        _quantiles_by_language(deduplicated, quantile).filter(
            F.lit(not model.texts.isEmpty())
        )
    )
    threshold = F.col("quantile") * F.pow(
        float(tolerance), 1 + BENEFIT_OF_THE_DOUBT / F.col("n_tokens")
    )
    within_thresholds = (F.col("perplexity") <= F.col("max_perplexity")) & (
        F.col("looped") <= max_repetition
    )
    return (
        lookup(scored, quantiles, "language")
        .withColumns(
            {"perplexity": F.pow(10.0, "log_perplexity"), "max_perplexity": threshold}
        )
        .withColumn("looped", F.col("n_looped") / F.col("n_tokens"))
        .withColumn(
            "kept",
            (F.col("n_tokens") > 1) & (F.isnull("max_perplexity") | within_thresholds),
        )
    )


def classify_by_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    *,
    quantile: float = 2 / 3,
    tolerance: float = 5.0,
    max_repetition: float = 0.3
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``perplexity``, ``max_perplexity`` threshold and ``kept`` flag.

    The threshold is ``tolerance`` times a quantile of the language's perplexities, and is relaxed for very short texts.
    A tolerance of 1 drops a fixed fraction regardless of corpus quality; the default drops only outliers. Documents
    exactly at the threshold are kept.

    An n-gram model gives a common word high probability no matter how often it has just been repeated. So where a
    threshold applies, a text is also dropped if the fraction of its tokens that repeat a word or short phrase exceeds
    ``max_repetition``. That fraction is returned as ``looped``.

    The quantile excludes the model's training texts, and a language with no other texts has no threshold. Duplicates
    and most near duplicates count once, so they can't skew the threshold. Rows with a null language form one group. A
    text without words is scored as a single EOS token and is never kept. A model trained on no text sets no thresholds
    and keeps every text that has words. Other columns are ignored.
    """
    classified = _apply_perplexity_thresholds(
        docs,
        F.struct(corpus.doc_id(), "lang").alias("row"),
        model,
        quantile,
        tolerance,
        max_repetition,
    )
    return corpus.restored(classified, "perplexity", "max_perplexity", "kept", "looped")


def filter_by_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    *,
    quantile: float = 2 / 3,
    tolerance: float = 5.0,
    max_repetition: float = 0.3
) -> DataFrame:
    """Return the rows that ``classify_by_perplexity`` marks as kept, with only their original columns."""
    return corpus.restored(
        _apply_perplexity_thresholds(
            docs, corpus.row_struct(), model, quantile, tolerance, max_repetition
        ).filter("kept")
    )
