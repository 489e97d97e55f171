"""Read Parquet footers to determine the schema of each file in a table.

Spark infers a table's schema from one file and reads columns missing from other files as null. Schema merging also
hides missing columns, so this module compares the footers directly.
"""

import hashlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainbook.sources.folders import as_pattern

# Read up to this many footers on the driver to avoid the overhead of a Spark job.
FEW_FILES = 32

_THREADS = 32
_schemas_by_signature: dict[str, StructType] = {}


class SchemaGroup(NamedTuple):
    """A schema and the files that share it."""

    schema: StructType
    files: list[str]


def _read_signatures_on_executors(
    spark: SparkSession, uris: list[str]
) -> dict[str, str]:
    """Hash each file's schema on the executors, omitting files that PyArrow cannot open."""

    def read_signature(uri: str) -> str | None:
        try:
            # Skip the first line, which identifies the Python object rather than the schema.
            return hashlib.sha256(
                str(pq.read_metadata(uri).schema).partition("\n")[2].encode()
            ).hexdigest()
        except (OSError, pa.ArrowException):
            return None

    @F.arrow_udf("string")
    def read_signatures_udf(uri_batch: pa.Array) -> pa.Array:
        return pa.array(map(read_signature, uri_batch.to_pylist()), pa.string())

    uris_df = spark.createDataFrame(pa.table({"uri": uris})).repartition(
        spark.sparkContext.defaultParallelism
    )
    signature_table = uris_df.select("uri", read_signatures_udf("uri")).toArrow()
    return {
        uri: digest
        for uri, digest in zip(*signature_table.to_pydict().values())
        if digest
    }


def _signatures_by_session(
    spark: SparkSession, uris: list[str], skip_unreadable: bool
) -> dict[str, str | None]:
    """Read each file's schema as a string via the driver JVM, which can access every file system that Spark can."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class, reader_class = (
        getattr(spark._jvm, f"org.apache.{name}")
        for name in ("hadoop.fs.Path", "parquet.hadoop.ParquetFileReader")
    )

    def read_signature(uri: str) -> str | None:
        try:
            return (
                reader_class.readFooter(hadoop_conf, path_class(unquote(uri)))
                .getFileMetaData()
                .getSchema()
                .toString()
            )
        except Py4JJavaError:
            if skip_unreadable:
                return None
            raise

    if len(uris) <= FEW_FILES:
        return {uri: read_signature(uri) for uri in uris}
    with ThreadPoolExecutor(_THREADS) as pool:
        return dict(zip(uris, pool.map(read_signature, uris)))


def group_files_by_schema(
    spark: SparkSession, uris: list[str], skip_unreadable: bool = False
) -> list[SchemaGroup]:
    """Group a DataFrame's ``inputFiles`` by schema, ordered by path."""
    signatures = (
        _read_signatures_on_executors(spark, uris) if len(uris) > FEW_FILES else {}
    )
    signatures |= _signatures_by_session(
        spark, [uri for uri in uris if uri not in signatures], skip_unreadable
    )
    files_by_signature = defaultdict(list)
    for uri in sorted(filter(signatures.get, uris)):
        files_by_signature[signatures[uri]].append(unquote(uri))
    for signature in files_by_signature.keys() - _schemas_by_signature.keys():
        _schemas_by_signature[signature] = spark.read.parquet(
            as_pattern(files_by_signature[signature][0])
        ).schema
    return [
        SchemaGroup(_schemas_by_signature[signature], paths)
        for signature, paths in files_by_signature.items()
    ]
