"""Jobs over the campaign model messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import model as model_ops
from vitrine.operators.sequencing import block_bucket, running_max_before
from vitrine.session import run_path
from vitrine.sources import tables


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.model_messages(spark, data_dir)


def written_snapshots(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """The snapshot table with winning payloads, written once to the work area.

    Jobs that both order snapshots and decode them read this table twice;
    writing it (one row per minute and message of its model) keeps every message from
    being parsed twice and cuts the lineage for retries.
    """
    path = run_path(spark, "snapshots")
    model_ops.snapshots(messages, with_payload=True).write.parquet(path)
    return spark.read.parquet(path)


def decode_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message (rejected / not_array / array) and count its rows."""
    return model_ops.decode_summary(_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable messages with the reason, written to a quarantine table."""
    rejects = model_ops.message_rejects(_messages(spark, data_dir))
    path = run_path(spark, "message_rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def model_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One impact per (message, customer, product slot); last full row wins."""
    return model_ops.model_impacts(_messages(spark, data_dir))


def model_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's score map per customer, exploded to one entry per row."""
    return model_ops.model_map(_messages(spark, data_dir))


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning message of each 60-second publish window."""
    return model_ops.snapshots(_messages(spark, data_dir)).select("window_start", "window_end", "seq")


def build_model_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects table and the snapshot table; return the snapshots, one row each."""
    messages = _messages(spark, data_dir)
    base = run_path(spark, "model_snapshots")
    model_ops.message_rejects(messages).write.parquet(f"{base}/rejects")
    model_ops.snapshots(messages, with_payload=True).write.parquet(f"{base}/snapshots")
    snaps = model_ops.one_row_each(spark.read.parquet(f"{base}/snapshots"))
    return snaps.select("window_start", "window_end", "seq", "payload", "n_messages")


def snapshot_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's interval in force."""
    return model_ops.snapshot_validity(model_ops.snapshots(_messages(spark, data_dir)))


def model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot in force at each demand tick."""
    validity = model_ops.snapshot_validity(model_ops.snapshots(_messages(spark, data_dir)))
    ticks = tables.demand_ticks(spark, data_dir).select("tick_id", "tick_ts")
    return model_ops.model_as_of(ticks, validity).select("tick_id", "window_start", "seq")


def snapshot_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the long impacts table of every snapshot's winning model."""
    snaps = written_snapshots(spark, _messages(spark, data_dir))
    impacts = model_ops.snapshot_impacts(snaps, scan=snaps).select(
        "window_start", "seq", "customer_id", "product_id", "impact"
    )
    path = run_path(spark, "snapshot_impacts")
    impacts.write.parquet(path)
    return spark.read.parquet(path)


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: customers and impacts held, and customers known to shoppers."""
    snaps = written_snapshots(spark, _messages(spark, data_dir))
    impacts = model_ops.snapshot_impacts(snaps, scan=snaps)
    return model_ops.model_coverage(snaps, impacts, tables.shoppers(spark, data_dir))


def impact_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: spread of snapshot impacts, flagging ones that price below zero."""
    snaps = written_snapshots(spark, _messages(spark, data_dir))
    return model_ops.impact_distribution(model_ops.snapshot_impacts(snaps, scan=snaps))


def customer_impact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot where a customer's impact for a product changes, appears or leaves."""
    snaps = written_snapshots(spark, _messages(spark, data_dir))
    impacts = model_ops.snapshot_impacts(snaps, scan=snaps)
    return model_ops.customer_impact_changes(snaps, impacts)


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages a streaming model job drops as late, read in ``seq`` order.

    The watermark before a message is the greatest publish_ts among accepted
    messages with a smaller seq; a message is late when its window ends at or
    before it.  The running maximum is computed per block of seqs, with only
    one summary row per block crossing blocks.
    """
    return late_accepted(model_ops.accepted_messages(messages).select("seq", "publish_ts").dropDuplicates(["seq"]))


def late_accepted(accepted: DataFrame) -> DataFrame:
    """The late ones among accepted messages, given as one (seq, publish_ts) row each."""
    marked = running_max_before(
        accepted, "seq", "publish_ts", "watermark", block_bucket(F.col("seq"))
    )
    window = F.window("publish_ts", model_ops.WINDOW)
    late = marked.select("seq", "publish_ts", window.alias("w"), "watermark").filter(
        F.col("w.end") <= F.col("watermark")
    )
    return late.select("seq", "publish_ts", F.col("w.start").alias("window_start"), "watermark")


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model messages the streaming model job drops as late."""
    return late_messages(_messages(spark, data_dir))


# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their own names.  Tests compare each job with it.

_MESSAGES_CTE = r"""
msg AS (
    SELECT seq, any_value(publish_ts) AS publish_ts, any_value(payload) AS payload
    FROM model_messages GROUP BY seq
),
cls AS (
    SELECT seq, publish_ts, payload, octet_length(payload) AS n_bytes,
           try(decode(payload)) AS txt
    FROM msg
),
msgs AS (
    SELECT *,
        CASE WHEN n_bytes = 0 THEN 'empty'
             WHEN txt IS NULL THEN 'bad_utf8'
             WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json' END AS reason
    FROM cls
),
arrays AS (
    SELECT seq, publish_ts, json_extract(txt, '$[*]') AS elems
    FROM msgs WHERE reason IS NULL AND json_type(txt) = 'ARRAY'
),
elements AS (
    SELECT seq, publish_ts, unnest(elems) AS e, unnest(generate_series(0, len(elems) - 1)) AS pos
    FROM arrays
),
full_rows AS (
    SELECT seq, publish_ts, pos, e, json_extract_string(e, '$[0]') AS customer_id
    FROM elements
    WHERE json_type(e) = 'ARRAY' AND json_array_length(e) >= 11
      AND json_type(e, '$[0]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'HUGEINT')
),
last_rows AS (
    SELECT * FROM full_rows
    QUALIFY row_number() OVER (PARTITION BY seq, customer_id ORDER BY pos DESC) = 1
),
slot_items AS (
    SELECT seq, publish_ts, customer_id, s AS slot,
           json_type(e, '$[' || (s + 1) || ']') AS kind,
           json_extract_string(e, '$[' || (s + 1) || ']') AS txt
    FROM last_rows, range(10) t(s)
),
impacts AS (
    SELECT seq, customer_id, lpad(slot::VARCHAR, 2, '0') AS product_id, v AS impact
    FROM (
        SELECT *, CASE
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'HUGEINT') THEN try_cast(txt AS DOUBLE)
            WHEN kind = 'VARCHAR'
                 AND regexp_full_match(txt, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(trim(txt) AS DOUBLE) END AS v
        FROM slot_items
    ) WHERE v IS NOT NULL AND isfinite(v)
),
accepted AS (
    SELECT seq, publish_ts,
        make_timestamptz((epoch_us(publish_ts) // 60000000) * 60000000) AS window_start
    FROM msgs WHERE reason IS NULL
),
snaps AS (
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
           arg_max(seq, (epoch_us(publish_ts), seq)) AS seq, count(*) AS n_messages
    FROM accepted GROUP BY window_start
),
snap_impacts AS (
    SELECT s.window_start, s.seq, i.customer_id, i.product_id, i.impact
    FROM snaps s JOIN impacts i USING (seq)
)
"""

DECODE_MODEL_SQL = "WITH" + _MESSAGES_CTE + r"""
, typed AS (
    SELECT seq, json_type(txt) AS jtype FROM msgs WHERE reason IS NULL
),
counted AS (
    SELECT seq, json_array_length(txt)::BIGINT AS n_rows
    FROM msgs JOIN typed USING (seq) WHERE jtype = 'ARRAY'
),
fulls AS (
    SELECT seq, count(*) AS n_full, count(DISTINCT customer_id) AS n_cust FROM full_rows GROUP BY seq
)
SELECT m.seq, m.publish_ts,
    CASE WHEN m.reason IS NOT NULL THEN 'rejected'
         WHEN t.jtype = 'ARRAY' THEN 'array' ELSE 'not_array' END AS status,
    c.n_rows,
    CASE WHEN c.seq IS NOT NULL THEN coalesce(f.n_full, 0)::BIGINT END AS n_full_rows,
    CASE WHEN c.seq IS NOT NULL THEN coalesce(f.n_cust, 0)::BIGINT END AS n_customers
FROM msgs m LEFT JOIN typed t USING (seq) LEFT JOIN counted c USING (seq) LEFT JOIN fulls f USING (seq)
"""

MESSAGE_REJECTS_SQL = "WITH" + _MESSAGES_CTE + """
SELECT seq, publish_ts, reason, n_bytes::BIGINT AS n_bytes FROM msgs WHERE reason IS NOT NULL
"""

MODEL_IMPACTS_SQL = "WITH" + _MESSAGES_CTE + """
SELECT seq, customer_id, product_id, impact FROM impacts
"""

MODEL_MAP_SQL = "WITH" + _MESSAGES_CTE + """
SELECT seq, customer_id, 'product_' || product_id AS model_key, impact FROM impacts
"""

LATEST_MODEL_SQL = "WITH" + _MESSAGES_CTE + """
SELECT window_start, window_end, seq FROM snaps
"""

BUILD_MODEL_SNAPSHOTS_SQL = "WITH" + _MESSAGES_CTE + """
SELECT s.window_start, s.window_end, s.seq, m.payload, s.n_messages::BIGINT AS n_messages
FROM snaps s JOIN msg m USING (seq)
"""

SNAPSHOT_VALIDITY_SQL = "WITH" + _MESSAGES_CTE + """
SELECT window_start, seq, window_end AS valid_from,
       lead(window_end) OVER (ORDER BY window_start) AS valid_to
FROM snaps
"""

MODEL_AS_OF_SQL = "WITH" + _MESSAGES_CTE + """
SELECT t.tick_id, s.window_start, s.seq
FROM demand_ticks t ASOF LEFT JOIN snaps s ON t.tick_ts >= s.window_end
"""

SNAPSHOT_IMPACTS_SQL = "WITH" + _MESSAGES_CTE + """
SELECT window_start, seq, customer_id, product_id, impact FROM snap_impacts
"""

MODEL_COVERAGE_SQL = "WITH" + _MESSAGES_CTE + """
, per AS (
    SELECT window_start, customer_id, count(*) AS n,
           bool_or(customer_id IN (SELECT customer_id FROM shoppers)) AS known
    FROM snap_impacts GROUP BY window_start, customer_id
)
SELECT s.window_start, s.seq,
       coalesce(count(p.customer_id), 0)::BIGINT AS n_customers,
       coalesce(sum(p.n), 0)::BIGINT AS n_impacts,
       coalesce(count(p.customer_id) FILTER (WHERE p.known), 0)::BIGINT AS n_known_customers
FROM snaps s LEFT JOIN per p USING (window_start)
GROUP BY s.window_start, s.seq
"""

IMPACT_DISTRIBUTION_SQL = "WITH" + _MESSAGES_CTE + """
SELECT product_id, count(*)::BIGINT AS n, count(DISTINCT customer_id)::BIGINT AS n_customers,
       min(impact) AS min_impact, max(impact) AS max_impact, avg(impact) AS avg_impact,
       count(*) FILTER (WHERE impact < 0)::BIGINT AS n_negative,
       count(*) FILTER (WHERE impact > 2)::BIGINT AS n_over_2
FROM snap_impacts GROUP BY product_id
"""

CUSTOMER_IMPACT_CHANGES_SQL = "WITH" + _MESSAGES_CTE + """
, pairs AS (SELECT DISTINCT customer_id, product_id FROM snap_impacts),
grid AS (
    SELECT p.customer_id, p.product_id, s.window_start, i.impact
    FROM pairs p CROSS JOIN snaps s
    LEFT JOIN snap_impacts i
      ON i.customer_id = p.customer_id AND i.product_id = p.product_id AND i.window_start = s.window_start
),
lagged AS (
    SELECT *, lag(impact) OVER (PARTITION BY customer_id, product_id ORDER BY window_start) AS prev_impact
    FROM grid
)
SELECT customer_id, product_id, window_start, prev_impact, impact
FROM lagged WHERE prev_impact IS DISTINCT FROM impact
"""

STREAM_LATE_DATA_SQL = "WITH" + _MESSAGES_CTE + """
, marked AS (
    SELECT seq, publish_ts, window_start,
           max(publish_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM accepted
)
SELECT seq, publish_ts, window_start, watermark FROM marked
WHERE window_start + INTERVAL 60 SECOND <= watermark
"""
