"""Read a directory of text files as numbered lines, splitting large files across tasks."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import summarize
from grainbook.sources.feeds import StreamOptions, create_stream_reader
from grainbook.sources.folders import as_pattern
from grainbook.sources.scratch import materialize

_SPLIT_KEY = ["file_name", "split_start"]


def stream_lines(
    spark: SparkSession, input_dir: str, stream_options: StreamOptions
) -> DataFrame:
    """Stream the lines of the files in ``input_dir``. Each micro-batch can be passed to ``with_line_numbers``."""
    text_df = create_stream_reader(spark, stream_options).text(
        as_pattern(str(input_dir))
    )
    return text_df.selectExpr(
        # Spark returns the file name URL-encoded.
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def with_line_numbers(lines_df: DataFrame, after_id: int) -> DataFrame:
    """Add a 1-based ``line_no`` within each file and a ``line_id`` greater than ``after_id``, in file order.

    Each task reads its file split sequentially, so a line's position is its offset in the split plus the row counts
    of the preceding splits. Only those counts, one row per split, are shuffled to a single partition.
    """
    lines_df = materialize(
        lines_df.selectExpr("*", "monotonically_increasing_id() AS sequence")
    )
    split_offsets_df = summarize(
        lines_df, _SPLIT_KEY, "min(sequence) AS first", "count(*) AS size"
    ).selectExpr(
        *_SPLIT_KEY,
        "sum(size) OVER (PARTITION BY file_name ORDER BY split_start) - size - first + 1 AS to_line_no",
        f"sum(size) OVER (ORDER BY file_name, split_start) - size - first + 1 + {after_id:d} AS to_line_id",
    )
    return lines_df.join(materialize(split_offsets_df), _SPLIT_KEY).selectExpr(
        "sequence + to_line_id AS line_id",
        "file_name",
        "CAST(sequence + to_line_no AS int) AS line_no",
        "line_text",
    )
