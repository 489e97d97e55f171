"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py SOURCE OUTPUT

SOURCE contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the full output of the previous stage,
and all but the last preserve their input columns. See each stage's operator for how it handles nulls, empty texts,
ties and duplicate rows.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.llm.boilerplate import remove_boilerplate
from grainbook.llm.corpus import read_documents, read_labels, materialize_with_cleanup
from grainbook.llm.jaccard_join import drop_near_duplicates
from grainbook.llm.mixing import mix
from grainbook.llm.packing import pack_sequences
from grainbook.llm.perplexity_filter import filter_by_perplexity, train_on_trusted
from grainbook.session import build_session
from grainbook.sources.scratch import temporary_results


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with unusually high perplexity for their language. Keep all if none are labeled good."""
    return filter_by_perplexity(
        docs, train_on_trusted(docs, read_labels(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. Rows are kept even if they end up empty."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to each source's target share, using a document at most twice. Drop documents with no words."""
    return mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token ids into sequences of 2048 tokens, returning the pieces and their positions."""
    return pack_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder of the documents and labels tables")
    parser.add_argument("output", help="new folder for the packed pieces as Parquet")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_results(spark):
        run(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
