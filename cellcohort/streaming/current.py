"""The current count table and the responder comparison, maintained from a stream of deliveries.

The table keeps one row per sample, that of its latest delivery, dealt into buckets by
the sample's hash. A merge reads only the buckets it touches, brings new rows into them
and writes them anew, so it replaces rows by sample and thereby the counts by sample and
population. Rows may arrive late or in any order.

To write a bucket for every few rows would cost the square of the stream's length. So a
micro-batch that is small next to the table is only stored beside it, and a later one
merges all that wait. Readers see both, the latest delivery of each sample.

A micro-batch writes to a folder of its own, and readers take each bucket from the
latest complete folder that has it. A replayed micro-batch starts from what earlier
ones left and overwrites its folder, so a restart neither loses nor doubles rows.
Replaced folders are removed once a later micro-batch starts, if this run wrote them.
After each micro-batch an optional callback publishes results.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellcohort.sources.files import matching, remove_folder
from cellcohort.sources.staging import short_lived
from cellcohort.study import CORE_POPULATIONS

CURRENT_COUNT_COLUMNS = ("sample", "population", "count", "received_at", "batch")
#: Must stay the same for the life of a table.
DEFAULT_BUCKETS = 64
#: Waiting rows are merged once they are this share of the stored ones.
MERGE_SHARE = 0.75


def state_columns(columns: list[str]) -> list[str]:
    """Columns kept per sample: all but the key and the free-text note, arrival first."""
    rest = [c for c in columns if c not in ("sample", "received_at", "note")]
    return ["received_at", *rest]


def latest_per_sample(rows: DataFrame, keys: tuple[str, ...] = ("sample",)) -> DataFrame:
    """Per sample, the kept columns of its latest delivery. ``keys`` may add columns that follow from the sample."""
    cols = [c for c in state_columns(rows.columns) if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in cols])


def _number(path: str, name: str) -> int:
    return int(path.split(f"/{name}=")[1].split("/")[0])


def complete_folders(spark: SparkSession, table_dir: str, kind: str, before: int | None = None) -> dict[int, str]:
    """Completely written micro-batch folders of ``rows`` or ``waiting``, below ``before`` if given."""
    marks = matching(spark, os.path.join(table_dir, kind, "micro_batch=*", "_SUCCESS"))
    found = {_number(path, "micro_batch"): path.rsplit("/", 1)[0] for path in marks}
    return {turn: path for turn, path in found.items() if before is None or turn < before}


def bucket_folders(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, str]:
    """Each bucket's latest complete folder, of micro-batches below ``before`` if given."""
    complete = complete_folders(spark, table_dir, "rows", before)
    found = {}
    for path in matching(spark, os.path.join(table_dir, "rows", "micro_batch=*", "bucket=*")):
        if _number(path, "micro_batch") in complete:
            found[_number(path, "bucket")] = path
    return found


def waiting_folders(spark: SparkSession, table_dir: str, before: int | None = None) -> list[str]:
    """Folders of rows that came after the last merge, of micro-batches below ``before`` if given."""
    merged = max(complete_folders(spark, table_dir, "rows", before), default=-1)
    return [path for turn, path in complete_folders(spark, table_dir, "waiting", before).items() if turn > merged]


def start_current_rows(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    publish: Callable[[SparkSession, str, int], None] | None = None,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start maintaining the current rows of ``stream`` under ``table_dir``.

    ``publish(spark, table_dir, batch_id)`` runs after each micro-batch is merged.
    With ``available_now`` the query processes what is there and stops; otherwise it
    runs until stopped.
    """
    written: set[str] = set()
    replaced: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        while replaced:
            remove_folder(spark, replaced.pop())
        new = batch.select("sample", *state_columns(batch.columns))
        read = lambda paths: spark.read.schema(new.schema).parquet(*paths)
        turn = f"micro_batch={batch_id:012d}"
        stored, waiting = bucket_folders(spark, table_dir, before=batch_id), waiting_folders(spark, table_dir, before=batch_id)
        n_new = new.count() + (read(waiting).count() if waiting else 0)
        if stored and n_new < MERGE_SHARE * read(stored.values()).count():
            folder = os.path.join(table_dir, "waiting", turn)
            new.write.mode("overwrite").parquet(folder)
            written.add(folder)
        else:
            if waiting:
                new = new.unionByName(read(waiting))
            bucket = F.pmod(F.xxhash64("sample"), F.lit(buckets)).cast("int")
            touched = [r["bucket"] for r in new.select(bucket.alias("bucket")).distinct().collect()]
            old = [stored[b] for b in touched if b in stored]
            rows = new.unionByName(read(old)) if old else new
            placed = latest_per_sample(rows.withColumn("bucket", bucket).repartition("bucket"), ("bucket", "sample"))
            placed.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(table_dir, "rows", turn))
            replaced.extend(path for path in [*old, *waiting] if path in written)
            written.difference_update(replaced)
            written.update(path for path in bucket_folders(spark, table_dir).values() if turn in path)
        if publish is not None:
            publish(spark, table_dir, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_rows(spark: SparkSession, table_dir: str, where: Column | None = None) -> DataFrame:
    """The stored table: one current row per sample, optionally only rows matching ``where``.

    While rows wait, stored and waiting ones meet once by sample. Those that do not match
    travel empty, only to tell whether they replace one that does.
    """
    stored, waiting = spark.read.parquet(*bucket_folders(spark, table_dir).values()), waiting_folders(spark, table_dir)
    if not waiting:
        return stored if where is None else stored.where(where)
    rows = stored.unionByName(spark.read.schema(stored.schema).parquet(*waiting))
    if where is None:
        return latest_per_sample(rows).select(*stored.columns)
    rows = rows.withColumn("_chosen", F.coalesce(where, F.lit(False)))
    others = [c for c in stored.columns if c not in ("sample", "received_at")]
    rows = rows.select("sample", "received_at", "_chosen", *[F.when(F.col("_chosen"), F.col(c)).alias(c) for c in others])
    return latest_per_sample(rows).where("_chosen").select(*stored.columns)


def current_counts(current: DataFrame) -> DataFrame:
    """Long current counts: one row per sample and core population, NULL counts kept."""
    long = current.select(
        "sample", "received_at", "batch", *[F.col(p).cast("long") for p in CORE_POPULATIONS]
    ).unpivot(["sample", "received_at", "batch"], list(CORE_POPULATIONS), "population", "count")
    return long.select(*CURRENT_COUNT_COLUMNS)


def publish_responder_comparison(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    """Recompute the responder comparison from the current rows and publish it."""
    from cellcohort.operators.cohort import RESPONDER_COHORT
    from cellcohort.operators.composition import SUMMARY_COLUMNS, frequency_summary
    from cellcohort.plans.comparison import compare_responders

    current = read_current_rows(spark, table_dir, RESPONDER_COHORT.predicate())
    with short_lived(spark):
        rows = frequency_summary(current).select(*SUMMARY_COLUMNS)
        table = compare_responders(rows, ["population"]).withColumn("batch_id", F.lit(batch_id).cast("long"))
        table.write.mode("overwrite").parquet(os.path.join(table_dir, "responder_comparison"))


def read_published_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """The responder comparison as last published, ordered by p-value (missing last), then population."""
    table = spark.read.parquet(os.path.join(table_dir, "responder_comparison")).drop("batch_id")
    return table.orderBy(F.asc_nulls_last("p_value"), "population")
