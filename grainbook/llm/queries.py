"""Report queries that run each operator with its production settings on a source folder's ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.llm.boilerplate import remove_boilerplate
from grainbook.llm.corpus import (
    read_documents,
    read_labels,
    repartition_if_small,
    stored,
    trusted,
    sample_trusted_documents,
)
from grainbook.llm.jaccard_join import near_duplicate_groups
from grainbook.llm.likelihood_ratio import fit_log_ratios, classify_by_likelihood_ratio
from grainbook.llm.mixing import plan_mix
from grainbook.llm.packing import pack_sequences
from grainbook.llm.perplexity_filter import classify_by_perplexity, train_on_trusted
from grainbook.llm.repeated_spans import remove_repeated_spans
from grainbook.llm.token_matrices import unpack_token_matrices, write_token_matrices
from grainbook.llm.trigram_model import score_documents, train_trigram_model
from grainbook.llm.winnowing import with_fingerprints
from grainbook.sources.scratch import new_scratch_path


def _with_checksums(pieces: DataFrame) -> DataFrame:
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def likelihood_ratio_quality(
    spark: SparkSession, source: str, *, max_trusted: int | None = None
) -> DataFrame:
    """Return each document's quality metrics and classification, using all documents labelled as good as the reference.

    To hold some out for evaluation, set ``max_trusted`` to limit the number of document ids sampled.
    """
    docs = read_documents(spark, source).select("doc_id", "text")
    labels = read_labels(spark, source)
    trusted_docs = (
        trusted(docs, labels)
        if max_trusted is None
        else sample_trusted_documents(docs, labels, max_trusted)
    )
    log_ratios = fit_log_ratios(docs, stored(trusted_docs, {"compression": "zstd"}))
    return classify_by_likelihood_ratio(docs, log_ratios).drop("text")


def token_matrix_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the token matrices to a new folder and return one row per segment, with a checksum of its token ids."""
    matrices = write_token_matrices(
        read_documents(spark, source), target or new_scratch_path(spark)
    )
    return _with_checksums(unpack_token_matrices(matrices))


def repeated_span_removal(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a checksum of the remaining bytes."""
    return remove_repeated_spans(read_documents(spark, source)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def trigram_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 80% of the corpus."""
    docs = read_documents(spark, source)
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 <=> 1")
    model = train_trigram_model(docs.filter(~is_held_out), keep_training=True)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs.filter(is_held_out), model, with_training=True).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, source))


def boilerplate_removal(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with its source's boilerplate removed."""
    return remove_boilerplate(
        read_documents(spark, source).select("doc_id", "source", "text"), counts=True
    )


def perplexity_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's perplexity and classification under a model trained on all documents labelled as good."""
    docs = read_documents(spark, source)
    return classify_by_perplexity(
        docs, train_on_trusted(docs, read_labels(spark, source))
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return the hashes and positions of each document's winnowing fingerprint."""
    fingerprinted = with_fingerprints(
        repartition_if_small(read_documents(spark, source))
    )
    return fingerprinted.select(
        "doc_id", "text_fingerprint.hashes", "text_fingerprint.positions"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return plan_mix(read_documents(spark, source)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return _with_checksums(pack_sequences(read_documents(spark, source)))
