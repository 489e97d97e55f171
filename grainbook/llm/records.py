"""Messages (see ``blocks``) containing compressed NumPy records, for jobs with limited scratch disk space."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from grainbook.llm.arrays import run_starts
from grainbook.llm.blocks import message_schema, assign_shards

MESSAGE_SCHEMA = message_schema("records")

_SIZE_BYTES = 4


def compress_records(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Compress each array into one binary value, first grouping bytes by their position in a record (byte shuffle)."""
    planes = (
        array.view(np.uint8).reshape(-1, array.itemsize).T.copy().ravel()
        for array in arrays
    )
    values = [
        len(raw).to_bytes(_SIZE_BYTES) + pa.compress(raw, "zstd", asbytes=True)
        for raw in planes
    ]
    return pa.array(values, pa.binary())


def decompress_records(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> Iterator[np.ndarray]:
    """Yield one record array per binary value. This is the inverse of ``compress_records``."""
    for value in column:
        data = value.as_buffer()
        raw = pa.decompress(
            data[_SIZE_BYTES:], int.from_bytes(data[:_SIZE_BYTES]), "zstd"
        )
        planes = np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
        # Skip copying all-zero byte planes, which are common in the high bytes of counts.
        records = np.zeros(planes.shape[::-1], np.uint8)
        plane_maxima = planes.max(axis=1, initial=0)
        for byte_index in plane_maxima.nonzero()[0].tolist():
            records[:, byte_index] = planes[byte_index]
        yield records.ravel().view(dtype)


def route_to_shards(sender: int, records: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Partition records into one message per non-empty shard. The records must be sorted by ``key``."""
    receivers = assign_shards(records["key"], n_shards)
    starts = np.flatnonzero(run_starts(receivers))
    routing_columns = {
        "sender": np.full(len(starts), sender),
        "receiver": receivers[starts],
    }
    return pa.record_batch(
        routing_columns | {"records": compress_records(np.split(records, starts)[1:])}
    )


def reply_to_senders(requests: pa.Table, responses: Iterable[np.ndarray]) -> pa.Table:
    """Build a reply message for the sender of each request."""
    return pa.table(
        {
            "sender": requests["receiver"],
            "receiver": requests["sender"],
            "records": compress_records(responses),
        }
    )


def read_messages(messages: pa.Table, dtype: np.dtype | type) -> np.ndarray:
    """Decompress and concatenate the records of all messages, ordered by sender."""
    arrays = decompress_records(
        messages.select(["sender", "records"]).sort_by("sender")["records"], dtype
    )
    return np.concatenate(
        [np.empty(0, np.uint8), *(array.view(np.uint8) for array in arrays)]
    ).view(dtype)
