"""The streaming model job: model messages in, window snapshots out.

Messages arrive in ``seq`` order.  For each message the watermark is the
greatest publish_ts among accepted messages with a smaller seq (no delay);
a message whose 60-second window ends at or before it is late and ignored.
Each window is emitted once, when the watermark passes its end, with the
winner among its on-time messages (greatest ``(publish_ts, seq)``).
Undecodable messages go to a rejects sink and do not move the watermark.
Every message must hold a whole model: the numbered parts of a larger one are
put together by the batch snapshot jobs only, and count as empty models here.

Spark's built-in watermark advances only between micro-batches, which
matches this rule only with one message per batch.  The job therefore keeps
its own small state in ``foreachBatch``: the open windows' current winners,
the watermark and the last seq seen.  Within a batch the per-message
watermark is a running maximum over seq (computed per block of seqs), so
the rule holds exactly for any batch size.  State is versioned by batch id
and every output is an idempotent per-batch folder, so reruns and restarts
neither lose nor repeat output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import model as model_ops
from vitrine.operators.sequencing import block_bucket, running_max_before
from vitrine.streaming import sinks

MESSAGE_SCHEMA = "publish_ts timestamp, seq bigint, payload binary"
SNAPSHOT_SCHEMA = "window_start timestamp, window_end timestamp, seq bigint, publish_ts timestamp, payload binary"
REJECT_SCHEMA = "seq bigint, publish_ts timestamp, reason string, n_bytes bigint"
LATE_SCHEMA = "seq bigint, publish_ts timestamp, window_start timestamp, watermark timestamp"

# Every batch writes its outputs and its state as one table with a kind column.
_PART_SCHEMA = (
    "seq bigint, publish_ts timestamp, payload binary, reason string, n_bytes bigint, "
    "window_start timestamp, window_end timestamp, watermark timestamp, last_seq bigint"
)
SNAPSHOT, REJECT, LATE, OPEN, META, PROGRESS = "snapshot", "reject", "late", "open", "meta", "progress"


@dataclass(frozen=True)
class ModelStreamPaths:
    """Where one model stream keeps its outputs and state."""

    root: str

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _parts(df: DataFrame, kind: str | F.Column) -> DataFrame:
    """``df`` widened to the common batch layout, tagged with ``kind``, a name or a column of names."""
    spark = df.sparkSession
    layout = spark.createDataFrame([], _PART_SCHEMA)
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in layout.schema.fields]
    return df.select(*cols, (F.lit(kind) if isinstance(kind, str) else kind).alias(sinks.KIND_COLUMN))


def _previous_state(spark: SparkSession, paths: ModelStreamPaths, batch_id: int):
    if batch_id == 0:
        return None, None, spark.createDataFrame([], SNAPSHOT_SCHEMA)
    state = sinks.read_kind(spark, paths.batches, META, _PART_SCHEMA, batch_id - 1)
    meta = state.select(F.unix_micros("watermark").alias("watermark"), "last_seq").first()
    if meta is None:
        raise RuntimeError(f"state of batch {batch_id - 1} is missing under {paths.batches}")
    windows = sinks.read_kind(spark, paths.batches, OPEN, _PART_SCHEMA, batch_id - 1).select(
        "window_start", "window_end", "seq", "publish_ts", "payload"
    )
    return meta.watermark, meta.last_seq, windows


def _timestamp(value) -> F.Column:
    """A time that passed through the driver as microseconds."""
    return F.timestamp_micros(F.lit(value).cast("bigint"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: ModelStreamPaths) -> None:
    """Advance the model stream by one micro-batch, in one write.

    Order, lateness and winners need only ``(publish_ts, seq)``; the bodies
    join the winners at the end, so those of other messages are not moved.
    """
    watermark, last_seq, open_windows = _previous_state(spark, paths, batch_id)
    fresh = batch if last_seq is None else batch.filter(F.col("seq") > F.lit(last_seq))
    # Copies of a message within the batch share its seq; keep one.
    classified = model_ops.classify_messages(fresh.dropDuplicates(["seq"]), scan=batch).select(
        "seq", "publish_ts", "payload", "reason", "n_bytes"
    ).persist()
    try:
        rejects = classified.filter(F.col("reason").isNotNull()).select("seq", "publish_ts", "reason", "n_bytes")
        accepted = classified.filter(F.col("reason").isNull()).select("seq", "publish_ts")
        marked = running_max_before(accepted, "seq", "publish_ts", "_before", block_bucket(F.col("seq")))
        window = F.window("publish_ts", model_ops.WINDOW)
        marked = marked.select(
            "seq", "publish_ts", window.alias("w"),
            F.greatest(F.col("_before"), _timestamp(watermark)).alias("watermark"),
        )
        is_late = F.coalesce(F.col("w.end") <= F.col("watermark"), F.lit(False))
        late = marked.filter(is_late).select(
            "seq", "publish_ts", F.col("w.start").alias("window_start"), "watermark"
        )
        advancing = marked.filter(F.col("watermark").isNull() | (F.col("publish_ts") > F.col("watermark")))
        on_time = marked.filter(~is_late).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "seq", "publish_ts",
        )
        winners = on_time.unionByName(open_windows.drop("payload")).groupBy("window_start", "window_end").agg(
            F.max(F.struct("publish_ts", "seq")).alias("win")
        ).select("window_start", "window_end", "win.seq", "win.publish_ts")
        # A message of an open window came in an earlier batch, so no seq is there twice.
        bodies = classified.select("seq", "payload").unionByName(open_windows.select("seq", "payload"))
        winners = winners.join(bodies, "seq")
        totals = classified.agg(
            F.max(F.when(F.col("reason").isNull(), F.col("publish_ts"))).alias("top"),
            F.max("seq").alias("top_seq"),
        )
        new_watermark = F.greatest(totals.select("top").scalar(), _timestamp(watermark))
        prior_seq = F.lit(last_seq).cast("bigint") if last_seq is not None else F.lit(None).cast("bigint")
        new_last_seq = F.greatest(totals.select("top_seq").scalar(), prior_seq)
        closed = F.coalesce(F.col("window_end") <= new_watermark, F.lit(False))
        meta = spark.range(1).select(new_watermark.alias("watermark"), new_last_seq.alias("last_seq"))
        parts = (
            _parts(rejects, REJECT)
            .unionByName(_parts(late, LATE))
            .unionByName(_parts(advancing, PROGRESS))
            .unionByName(_parts(winners, F.when(closed, SNAPSHOT).otherwise(OPEN)))
            .unionByName(_parts(meta, META))
        )
        sinks.write_batch_parts(parts, paths.batches, batch_id)
    finally:
        classified.unpersist()


def start_model_stream(messages: DataFrame, paths: ModelStreamPaths, available_now: bool = True):
    """Start the job on a streaming DataFrame of (publish_ts, seq, payload)."""
    spark = messages.sparkSession
    writer = messages.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda batch, batch_id: process_batch(spark, batch, batch_id, paths)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def snapshot_table(spark: SparkSession, paths: ModelStreamPaths) -> DataFrame:
    """The closed windows emitted so far: window_start, window_end, seq, publish_ts, payload."""
    return sinks.read_kind(spark, paths.batches, SNAPSHOT, _PART_SCHEMA).select(
        "window_start", "window_end", "seq", "publish_ts", "payload"
    )


def reject_table(spark: SparkSession, paths: ModelStreamPaths) -> DataFrame:
    return sinks.read_kind(spark, paths.batches, REJECT, _PART_SCHEMA).select(
        "seq", "publish_ts", "reason", "n_bytes"
    )


def late_table(spark: SparkSession, paths: ModelStreamPaths) -> DataFrame:
    return sinks.read_kind(spark, paths.batches, LATE, _PART_SCHEMA).select(
        "seq", "publish_ts", "window_start", "watermark"
    )


def progress_table(spark: SparkSession, paths: ModelStreamPaths) -> DataFrame:
    """The messages that moved the watermark: seq, publish_ts, and the watermark before (null for the first)."""
    return sinks.read_kind(spark, paths.batches, PROGRESS, _PART_SCHEMA).select("seq", "publish_ts", "watermark")
