"""Intermediate results written once to the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cellcohort.sources.files import remove_at_end, remove_folder
from cellcohort.sources.tables import shared_dir

#: Folders staged inside the innermost ``short_lived`` block.
_held: ContextVar[list[str] | None] = ContextVar("held", default=None)


def staged(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage like ``checkpoint()``, with compressed columnar files
    that later readers prune, and it fixes the rows: every consumer and every
    retried task sees the same ones. A session without a checkpoint folder is
    refused. The folder is removed when the application ends, or at the end of
    the ``short_lived`` block around the call. ``compression`` names another Parquet
    codec than the session's.
    """
    spark = df.sparkSession
    path = shared_dir(spark, "cellcohort-stages", uuid.uuid4().hex)
    held = _held.get()
    if held is None:
        remove_at_end(spark, path)
    else:
        held.append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Removes what is staged inside the block once the block ends.

    For steps whose results are written before the block is left; a lazy result over
    a folder staged inside must not leave it.
    """
    held: list[str] = []
    token = _held.set(held)
    try:
        yield
    finally:
        _held.reset(token)
        for path in held:
            remove_folder(spark, path)
