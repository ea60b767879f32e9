"""Hash chunks of properties.

A chunk is a bucket of uprns: the flat table is written, measured and rebuilt
one bucket at a time. The bucket of a uprn depends on the uprn and the chunk
count only, so it is the same in every table, run and input order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_chunks(num_chunks: int, chunk_ids: Iterable[int] = ()) -> None:
    """Reject a chunk count below 1 and chunk ids outside ``[0, num_chunks)``."""
    if isinstance(num_chunks, bool) or not isinstance(num_chunks, int):
        raise ValueError(f"num_chunks must be an integer, not {num_chunks!r}")
    if num_chunks < 1:
        raise ValueError(f"num_chunks must be at least 1, not {num_chunks}")
    for chunk_id in chunk_ids:
        if isinstance(chunk_id, bool) or not isinstance(chunk_id, int):
            raise ValueError(f"chunk ids must be integers, not {chunk_id!r}")
        if not 0 <= chunk_id < num_chunks:
            raise ValueError(f"chunk id {chunk_id} is outside [0, {num_chunks})")


def chunk_of(key: Column | str, num_chunks: int) -> Column:
    """The chunk of each key: ``pmod(xxhash64(key as bigint), num_chunks)``.

    NULL keys belong to no chunk.
    """
    check_chunks(num_chunks)
    key = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(key.cast("bigint")), F.lit(num_chunks)).cast("int")
    return F.when(key.isNotNull(), bucket)


def chunk_where(key: Column | str, num_chunks: int, chunk_id: int) -> Column:
    """A predicate keeping the non-NULL keys of one chunk."""
    check_chunks(num_chunks, [chunk_id])
    key = F.col(key) if isinstance(key, str) else key
    return key.isNotNull() & (chunk_of(key, num_chunks) == F.lit(chunk_id))
