"""Campaign models of any size as messages of a limited size.

A model that fits is one plain array of rows, as every model message.  A larger
one goes out in numbered parts, objects that name their model and say how many
parts it has:

    {"model": "...", "part": 2, "parts": 7, "rows": [[customer_id, i0, ..., i9], ...]}

Readers take a model only when all of its parts are there.  The part that
completes it puts the whole model in force at once; until then the model
before it stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import messages as M
from vitrine.operators.model import accepted_messages, winning_rows
from vitrine.operators.sequencing import global_rank

ENVELOPE_BYTES = 120  # room for the fields around a part's rows, next to the model's name


def row_text(impacts: Column) -> Column:
    """A model row as JSON: the customer id, then one impact per slot."""
    opened = F.to_json(F.array("customer_id"))
    return F.concat(F.substring(opened, F.lit(1), F.length(opened) - 1), F.lit(","), F.array_join(impacts.cast("array<string>"), ","), F.lit("]"))


def model_bodies(impacts: DataFrame, model: str, max_bytes: int) -> DataFrame:
    """The messages of one model: part (from 1), payload.

    impacts: customer_id, product_id, impact, for the products of the model's
    slots; a missing one counts as 0.  Rows are dealt to parts in order of
    customer, as many to each as surely fit.
    """
    slots = F.transform(F.sequence(F.lit(0), F.lit(M.MODEL_WIDTH - 1)), lambda j: F.coalesce(F.try_element_at("scores", M.slot_product_id(j)), F.lit(0.0)))
    scores = F.map_from_entries(F.collect_list(F.struct("product_id", "impact")))
    rows = impacts.groupBy("customer_id").agg(scores.alias("scores")).select("customer_id", row_text(slots).alias("row"))
    ranked = global_rank(rows, [F.col("customer_id")], "rank")
    total, longest, size = ranked.agg(F.count("*"), F.max(F.octet_length("row")), F.sum(F.octet_length("row") + 1)).first()
    if not total:
        return rows.sparkSession.createDataFrame([], "part bigint, payload binary")
    whole = size + 1 <= max_bytes
    per_part = total if whole else (max_bytes - ENVELOPE_BYTES - len(model.encode())) // (longest + 1)
    if per_part < 1:
        raise ValueError(f"a model row of {longest} bytes does not fit into messages of {max_bytes}")
    parts = -(-total // per_part)
    part = (F.floor((F.col("rank") - 1) / per_part) + 1).cast("bigint").alias("part")
    listed = ranked.groupBy(part).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "row"))), lambda r: r["row"]), ",").alias("rows"))
    array = F.concat(F.lit("["), "rows", F.lit("]"))
    head = F.to_json(F.struct(F.lit(model).alias("model"), "part", F.lit(parts).alias("parts")))
    body = array if whole else F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"rows":'), array, F.lit("}"))
    return listed.select("part", F.encode(body, "UTF-8").alias("payload"))


def latest_complete_model(messages: DataFrame) -> DataFrame:
    """The newest model all of whose messages are there: customer_id, product_id, impact, part.

    messages: publish_ts, seq, payload.  A model counts from its last part to
    arrive.  A customer listed twice keeps the row of the later part.
    """
    read = accepted_messages(messages).select("publish_ts", "seq", F.inline(F.array(M.model_part(F.col("doc"), F.col("seq"))))).filter("rows is not null")
    arrived = read.groupBy("model", "part", "parts").agg(F.min(F.struct("publish_ts", "seq")).alias("at"))
    complete = arrived.groupBy("model", "parts").agg(F.count("*").alias("n"), F.max("at").alias("at")).filter("n = parts")
    newest = complete.agg(F.max_by("model", "at")).scalar()
    chosen = read.withColumnRenamed("rows", "elements").withColumn("_newest", newest).filter("model = _newest")
    rows = winning_rows(chosen, ["part"])
    chosen = rows.groupBy("customer_id").agg(F.max(F.struct("part", "impacts")).alias("r"))
    slots = chosen.select("customer_id", "r.part", F.posexplode("r.impacts").alias("slot", "impact")).filter("impact is not null")
    return slots.select("customer_id", M.slot_product_id(F.col("slot")).alias("product_id"), "impact", "part")
