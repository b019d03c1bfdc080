"""The campaign model: from raw messages to snapshots and impact tables.

A message carries a whole model or a numbered part of one; a model in parts
takes effect with the message that completes it.  The model in force changes
once per 60-second publish window: the window's winning message (greatest
``(publish_ts, seq)`` among decodable ones that take effect) replaces the
previous model entirely.  Redelivered copies share a ``seq`` and are identical.

Decoding is expensive relative to picking a winner, so snapshot jobs choose
winners on ``(publish_ts, seq)`` first and unpivot only the winning messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import messages as M
from vitrine.functions.dates import MICROS_PER_SECOND, floor_to
from vitrine.operators.partitioning import spread
from vitrine.operators.sequencing import (
    as_of_interval_join,
    day_bucket,
    lead_in_order,
)

WINDOW = "60 seconds"


def classify_messages(messages: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Every message row with its parsed body and why it is rejected.

    Adds ``doc`` (VARIANT, null when rejected), ``reason`` (null when
    accepted), ``n_bytes`` and ``elements`` (ARRAY<VARIANT> for array
    bodies).  Redelivered copies are kept: they share a seq and are
    identical, so callers either take a maximum (which copies cannot change)
    or de-duplicate their small results by seq.

    The body is parsed in a generator: a filter on ``reason`` can then not
    be pushed below it with the parse copied in, so each body is parsed
    exactly once.  ``scan`` is the table scan behind ``messages`` when that
    is not itself a scan; its split count decides whether to spread.
    """
    M.allow_repeated_keys(messages.sparkSession)
    # Parsing is the costly step: messages are spread by seq first so it
    # runs on every core even when the input arrives in a few large splits,
    # and later groupings by (seq, ...) reuse this partitioning.
    parsed = spread(messages, "seq", source=scan).select(
        "*", F.inline(F.array(F.struct(M.parse_body(F.col("payload")).alias("doc"))))
    )
    return parsed.select(
        "*",
        M.reject_reason(F.col("payload"), F.col("doc")).alias("reason"),
        F.octet_length("payload").cast("bigint").alias("n_bytes"),
        M.as_array(F.col("doc")).alias("elements"),
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: seq, publish_ts, reason, n_bytes (one per seq)."""
    classified = classify_messages(messages)
    rejects = classified.filter(F.col("reason").isNotNull()).select("seq", "publish_ts", "reason", "n_bytes")
    return rejects.dropDuplicates(["seq"])


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Decodable messages with their parsed body (copies included)."""
    return classify_messages(messages).filter(F.col("reason").isNull())


def decode_summary(messages: DataFrame) -> DataFrame:
    """Per distinct seq: status, and for arrays the row, full-row and customer counts.

    Counting uses higher-order functions over the parsed array, so each
    message is handled in one projection with no explode or shuffle.
    """
    classified = classify_messages(messages)
    rows = F.transform(F.col("elements"), M.as_array)
    full = F.filter(rows, lambda r: M.is_full_row(r))
    customers = F.array_distinct(F.transform(full, lambda r: M.id_text(F.get(r, 0))))
    status = M.message_status(F.col("reason"), F.col("elements"))
    is_array = status == F.lit(M.STATUS_ARRAY)
    summary = classified.select(
        "seq",
        "publish_ts",
        status.alias("status"),
        F.when(is_array, F.size("elements").cast("bigint")).alias("n_rows"),
        F.when(is_array, F.size(full).cast("bigint")).alias("n_full_rows"),
        F.when(is_array, F.size(customers).cast("bigint")).alias("n_customers"),
    )
    return summary.dropDuplicates(["seq"])


def winning_rows(decoded: DataFrame, keys: list[str], part: str | None = None) -> DataFrame:
    """The full rows of decoded messages, one per (keys, customer): the last wins.

    ``decoded`` needs ``elements`` plus the ``keys`` columns identifying a
    model, and the column ``part`` that orders its messages if it may have
    several.  Returns keys, customer_id and ``impacts`` (array of ten nullable
    doubles, slot order).  Shorter rows never override a full one.
    """
    exploded = decoded.select(*keys, *([part] if part else []), F.posexplode("elements").alias("pos", "element"))
    place = F.struct(part, "pos") if part else F.col("pos")
    rows = exploded.select(*keys, place.alias("pos"), "element", M.as_array(F.col("element")).alias("items"))
    full = rows.filter(M.is_full_row(F.col("items")))
    scored = full.select(
        *keys,
        "pos",
        M.id_text(F.get(F.col("items"), 0)).alias("customer_id"),
        M.impact_values(F.col("element")).alias("impacts"),
    )
    # Groups are one message's rows for one customer, so they stay small.
    # Copies of a message give identical candidates, which max_by absorbs.
    return scored.groupBy(*keys, "customer_id").agg(
        F.max_by("impacts", "pos").alias("impacts")
    )


def impacts_from_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot winning rows to one row per (keys, customer, product) with an impact."""
    slots = rows.select(*keys, "customer_id", F.posexplode("impacts").alias("slot", "impact"))
    return slots.filter(F.col("impact").isNotNull()).select(
        *keys,
        "customer_id",
        M.slot_product_id(F.col("slot")).alias("product_id"),
        "impact",
    )


def model_impacts(messages: DataFrame) -> DataFrame:
    """seq, customer_id, product_id, impact for every decodable array message."""
    decoded = accepted_messages(messages).filter(F.col("elements").isNotNull())
    return impacts_from_rows(winning_rows(decoded, ["seq"]), ["seq"])


def model_map(messages: DataFrame) -> DataFrame:
    """Each message's per-customer score map, keyed product_00..product_09, exploded."""
    decoded = accepted_messages(messages).filter(F.col("elements").isNotNull())
    rows = winning_rows(decoded, ["seq"])
    entries = F.filter(
        F.transform(
            F.col("impacts"),
            lambda v, i: F.struct(M.slot_model_key(i).alias("key"), v.alias("value")),
        ),
        lambda e: e["value"].isNotNull(),
    )
    maps = rows.select("seq", "customer_id", F.map_from_entries(entries).alias("scores"))
    return maps.select("seq", "customer_id", F.explode("scores").alias("model_key", "impact"))


def arrived_models(accepted: DataFrame) -> DataFrame:
    """One row per model in the accepted messages: publish_ts, seq, seqs, since, parts, complete.

    ``publish_ts`` and ``seq`` are those of the last part to arrive, with
    which a complete model takes effect; ``seqs`` lists the messages of its
    parts in order and ``since`` is the first one's time.  A part that is sent
    again counts from its first arrival.
    """
    named = accepted.select("publish_ts", "seq", M.model_part(F.col("doc"), F.col("seq"), with_rows=False).alias("m"))
    parts = named.groupBy(F.col("m.model").alias("model"), F.col("m.parts").alias("parts"), F.col("m.part").alias("part")).agg(
        F.min(F.struct("publish_ts", "seq")).alias("at")
    )
    models = parts.groupBy("model", "parts").agg(
        F.max("at").alias("at"),
        F.min("at.publish_ts").alias("since"),
        F.array_sort(F.collect_list(F.struct("part", "at.seq"))).alias("messages"),
    )
    return models.select(
        "at.publish_ts", "at.seq", F.col("messages.seq").alias("seqs"), "since", "parts",
        (F.size("messages") == F.col("parts")).alias("complete"),
    )


def window_winners(accepted: DataFrame, *carried: str) -> DataFrame:
    """One row per 60-second publish window of accepted messages, with its winner's seq.

    Windows are epoch-aligned and half-open.  The winner is the greatest
    ``(publish_ts, seq)``; ``n_messages`` counts distinct seqs.  ``carried``
    names further columns to keep of the winner.
    """
    grouped = accepted.groupBy(F.window("publish_ts", WINDOW).alias("w")).agg(
        F.max(F.struct("publish_ts", "seq", *carried)).alias("win"),
        F.count_distinct("seq").alias("n_messages"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("win.seq").alias("seq"),
        F.col("n_messages").cast("bigint").alias("n_messages"),
        *[F.col(f"win.{c}").alias(c) for c in carried],
    )


def snapshots(messages: DataFrame, with_payload: bool = False) -> DataFrame:
    """The winner of each publish window, on request with its message bodies.

    Winners are chosen on ``(publish_ts, seq)`` alone; their bodies are then
    fetched by seq, so the bodies of all other messages are never shuffled.
    With bodies, a model in parts has a row for each: ``part`` numbers them
    and ``closing`` marks the one that put the model in force.
    """
    models = arrived_models(accepted_messages(messages)).filter("complete")
    if not with_payload:
        return window_winners(models)
    winners = window_winners(models, "seqs")
    wanted = winners.select("window_start", "window_end", "seq", "n_messages", F.posexplode("seqs").alias("place", "message_seq"))
    found = wanted.join(messages.select(F.col("seq").alias("message_seq"), "payload"), "message_seq")
    bodies = found.groupBy(*wanted.columns).agg(F.max("payload").alias("payload"))
    return bodies.select(
        "window_start", "window_end", "seq", "payload", "n_messages",
        (F.col("place") + 1).cast("bigint").alias("part"), (F.col("message_seq") == F.col("seq")).alias("closing"),
    )


def one_row_each(snaps: DataFrame) -> DataFrame:
    """A snapshot table with one row per snapshot, the message that put it in force."""
    return snaps.filter("closing") if "closing" in snaps.columns else snaps


def snapshot_validity(snaps: DataFrame) -> DataFrame:
    """Each snapshot's interval in force: [window_end, next snapshot's window_end)."""
    base = one_row_each(snaps).select("window_start", "window_end", "seq")
    led = lead_in_order(base, "window_start", "window_end", "valid_to", day_bucket(F.col("window_start")))
    return led.select(
        "window_start", "seq", F.col("window_end").alias("valid_from"), "valid_to"
    )


def model_as_of(ticks: DataFrame, validity: DataFrame) -> DataFrame:
    """Each tick with the snapshot in force at tick_ts (nulls before the first)."""
    joined = as_of_interval_join(
        ticks, "tick_ts", validity.select("window_start", "seq", "valid_from", "valid_to"),
        "valid_from", "valid_to",
    )
    return joined.drop("valid_from", "valid_to")


def snapshot_impacts(snaps_with_payload: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """The impacts of each snapshot's winning model, tagged with window_start.

    When ``scan`` (the table the snapshots were read from) arrives in fewer
    splits than cores, the winning bodies are spread over all cores before
    decoding.  Without a scan (a single snapshot, say) nothing is spread.
    """
    part = F.col("part") if "part" in snaps_with_payload.columns else F.lit(1).cast("bigint")
    bodies = snaps_with_payload.select("window_start", "seq", "payload", part.alias("part"))
    source = spread(bodies, "seq", "part", source=scan) if scan is not None else bodies
    # A generator, so that each body is parsed once, however often it is used above.
    parsed = source.select("window_start", "seq", "part", F.inline(F.array(F.struct(M.parse_body(F.col("payload")).alias("doc")))))
    decoded = parsed.select("window_start", "seq", "part", M.model_part(F.col("doc"), F.col("seq"))["rows"].alias("elements"))
    keys = ["window_start", "seq"]
    return impacts_from_rows(winning_rows(decoded, keys, "part"), keys)


def _newest_model(messages: DataFrame, all_messages: bool):
    """Time, seq and message seqs of the model that took effect last, or None.

    Among only some of the messages a model in parts may look incomplete or
    late, so any part there gives None too.
    """
    models = arrived_models(accepted_messages(messages))
    best = models.agg(
        F.max(F.when(F.col("complete"), F.struct("publish_ts", "seq", "seqs", "since"))).alias("b"),
        F.max("parts").alias("parts"),
    )
    # One row: the winner's keys, not its bodies.  Times pass through the driver
    # as microseconds, which no local clock change makes ambiguous.
    row = best.select(
        F.unix_micros("b.publish_ts").alias("publish_ts"), F.unix_micros("b.since").alias("since"), "b.seq", "b.seqs", "parts"
    ).first()
    return row if row.seq is not None and (all_messages or row.parts == 1) else None


def latest_snapshot(messages: DataFrame) -> DataFrame:
    """The winning model of the latest window in which one took effect, a row per message.

    The newest minute is tried first: its filter on publish_ts reaches the
    scan, so only recent data is read and parsed.  Only when that minute has
    no decodable message, or a part of a larger model, are all messages
    searched.  The winner's bodies are then fetched by seq (also pushed to the
    scan); only its keys pass through the driver.
    """
    none = "window_start timestamp, window_end timestamp, seq bigint, payload binary, part bigint"
    newest = messages.agg(F.unix_micros(F.max("publish_ts"))).first()[0]  # one scalar
    if newest is None:
        return messages.sparkSession.createDataFrame([], none)
    minute = floor_to(F.timestamp_micros(F.lit(newest)), 60 * MICROS_PER_SECOND)
    winner = _newest_model(messages.filter(F.col("publish_ts") >= minute), False) or _newest_model(messages, True)
    if winner is None:
        return messages.sparkSession.createDataFrame([], none)
    since, until = (F.timestamp_micros(F.lit(t)) for t in (winner.since, winner.publish_ts))
    chosen = messages.filter(F.col("seq").isin(winner.seqs) & F.col("publish_ts").between(since, until)).dropDuplicates(["seq"])
    start = floor_to(until, 60 * MICROS_PER_SECOND)
    return chosen.select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
        F.lit(winner.seq).alias("seq"),
        "payload",
        F.array_position(F.lit(winner.seqs), F.col("seq")).alias("part"),
    )


def latest_snapshot_impacts(messages: DataFrame) -> DataFrame:
    """The impacts of the latest snapshot's winning model."""
    return snapshot_impacts(latest_snapshot(messages))


def model_coverage(snaps: DataFrame, impacts: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per snapshot: customers and impacts in its model, and customers known to shoppers."""
    per_customer = impacts.groupBy("window_start", "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = shoppers.select("customer_id").distinct().withColumn("known", F.lit(1))
    flagged = per_customer.join(known, "customer_id", "left")
    totals = flagged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("n").alias("n_impacts"),
        F.count("known").alias("n_known_customers"),
    )
    out = one_row_each(snaps).select("window_start", "seq").join(totals, "window_start", "left")
    return out.select(
        "window_start",
        "seq",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_customers", "n_impacts", "n_known_customers")],
    )


def impact_distribution(impacts: DataFrame) -> DataFrame:
    """Per product: impact counts, range, mean, and values that price below zero."""
    return impacts.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("customer_id").cast("bigint").alias("n_customers"),
        F.min("impact").alias("min_impact"),
        F.max("impact").alias("max_impact"),
        F.avg("impact").alias("avg_impact"),
        F.count(F.when(F.col("impact") < 0, 1)).cast("bigint").alias("n_negative"),
        F.count(F.when(F.col("impact") > 2, 1)).cast("bigint").alias("n_over_2"),
    )


def customer_impact_changes(snaps: DataFrame, impacts: DataFrame) -> DataFrame:
    """Each snapshot at which a (customer, product) impact in force changes.

    Only present impacts are stored; absence is inferred where a pair's next
    impact is not in the next snapshot, so the work is linear in impacts, not in
    pairs times snapshots.  Appearing gives (null -> v), changing (v -> w),
    leaving (v -> null) at the first snapshot without the pair.
    """
    starts = one_row_each(snaps).select("window_start")
    order = lead_in_order(starts, "window_start", "window_start", "following", day_bucket(F.col("window_start")))
    # One row per publish minute is sent to the impacts, of which there may be
    # thousands in each snapshot.
    obs = impacts.join(F.broadcast(order), "window_start")
    pair = Window.partitionBy("customer_id", "product_id").orderBy("window_start")
    obs = obs.select(
        "customer_id", "product_id", "window_start", "following", "impact",
        F.when(F.lag("following").over(pair) == F.col("window_start"), F.lag("impact").over(pair)).alias("prev_impact"),
        F.lead("window_start").over(pair).alias("next_start"),
    )
    change = lambda start, before, after: F.struct(start.alias("window_start"), before.alias("prev_impact"), after.alias("impact"))
    changed = ~F.col("prev_impact").eqNullSafe(F.col("impact"))
    gone = F.col("following").isNotNull() & ~F.col("following").eqNullSafe(F.col("next_start"))
    changes = F.array(
        F.when(changed, change(F.col("window_start"), F.col("prev_impact"), F.col("impact"))),
        F.when(gone, change(F.col("following"), F.col("impact"), F.lit(None).cast("double"))),
    )
    return obs.select("customer_id", "product_id", F.inline(F.filter(changes, lambda c: c.isNotNull())))
