"""Decoding of campaign model messages.

A model message body is meant to be UTF-8 JSON: an array of rows
``[customer_id, i0, ..., i9]`` giving a customer's impact score for the
products in slots 0..9.  Bodies arrive dirty, so decoding is split into
column expressions that never throw:

* ``reject_reason``: why a body cannot be decoded at all (empty, bad UTF-8,
  not one complete JSON value), or null when it can;
* ``parse_body``: the body as a VARIANT, parsed once and reused;
* row helpers that recognise full rows and read ids and impacts.

Everything is built from Spark's variant functions, so decoding stays inside
whole-stage code generation; no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Slots per model row, and hence items per full row after the customer id.
MODEL_WIDTH = 10

# A quoted impact counts when its text is a plain decimal number.
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Variant type names that denote JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

REJECT_EMPTY = "empty"
REJECT_BAD_UTF8 = "bad_utf8"
REJECT_BAD_JSON = "bad_json"

STATUS_REJECTED = "rejected"
STATUS_NOT_ARRAY = "not_array"
STATUS_ARRAY = "array"


def body_text(body: Column) -> Column:
    """The body as text, or null when its bytes are not valid UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


def parse_body(body: Column) -> Column:
    """The body as a VARIANT; null when it is not one complete JSON value.

    The parser stops behind the first value.  The text is therefore parsed as
    the first of two array items, the second being a mark that the text cannot
    contain, its own hash: only one complete value leaves exactly these two.
    The items go through a lambda, so that the text is parsed once, not each
    time they are looked at.
    """
    text = body_text(body)
    mark = F.md5(body)
    items = as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))))
    whole = lambda p: (F.size(p["items"]) == 2) & (F.try_variant_get(F.get(p["items"], 1), "$", "string") == p["mark"])
    parsed = F.array(F.struct(items.alias("items"), mark.alias("mark")))
    return F.get(F.transform(parsed, lambda p: F.when(whole(p), F.get(p["items"], 0))), 0)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, as the format does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def reject_reason(body: Column, parsed: Column) -> Column:
    """'empty', 'bad_utf8' or 'bad_json', checked in that order; else null."""
    return (
        F.when(F.octet_length(body) == 0, F.lit(REJECT_EMPTY))
        .when(~F.is_valid_utf8(body.cast("string")), F.lit(REJECT_BAD_UTF8))
        .when(parsed.isNull(), F.lit(REJECT_BAD_JSON))
    )


def message_status(reason: Column, elements: Column) -> Column:
    """'rejected', 'not_array' (valid JSON of another shape) or 'array'."""
    return (
        F.when(reason.isNotNull(), F.lit(STATUS_REJECTED))
        .when(elements.isNull(), F.lit(STATUS_NOT_ARRAY))
        .otherwise(F.lit(STATUS_ARRAY))
    )


def as_array(value: Column) -> Column:
    """A VARIANT holding a JSON array as ARRAY<VARIANT>; null for any other shape."""
    return F.try_variant_get(value, "$", "array<variant>")


def model_part(doc: Column, seq: Column, with_rows: bool = True) -> Column:
    """Which model a message belongs to, and as which of how many parts: model, part, parts, rows.

    A numbered part of a larger model is an object of its own kind.  Any other
    message is a model by itself, part 1 of 1, named by its seq; ``rows`` is
    null when it is not an array, which makes it an empty model.  Taking the
    rows out copies them, so they can be left out where only the names count.
    """
    field = lambda name, kind: F.try_variant_get(doc, f"$.{name}", kind)
    model, part, parts, rows = field("model", "string"), field("part", "bigint"), field("parts", "bigint"), field("rows", "array<variant>")
    numbered = model.isNotNull() & part.between(1, parts) & rows.isNotNull()
    one = F.lit(1).cast("bigint")
    found = lambda name, part, parts, rows: F.struct(
        name.alias("model"), part.alias("part"), parts.alias("parts"), *([rows.alias("rows")] if with_rows else [])
    )
    return F.when(numbered, found(F.concat(F.lit("model "), model), part, parts, rows)).otherwise(
        found(F.concat(F.lit("seq "), seq.cast("string")), one, one, as_array(doc))
    )


def is_json_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike(_NUMBER_TYPES)


def is_json_string(value: Column) -> Column:
    return F.schema_of_variant(value) == F.lit("STRING")


def id_text(value: Column) -> Column:
    """A customer id item as text: a JSON string as is, a number as its digits."""
    return F.when(
        is_json_string(value) | is_json_number(value),
        F.variant_get(value, "$", "string"),
    )


def is_full_row(items: Column, width: int = MODEL_WIDTH) -> Column:
    """A row with an id (string or number) followed by at least ``width`` items."""
    return F.coalesce(
        (F.size(items) >= F.lit(width + 1)) & id_text(F.get(items, 0)).isNotNull(),
        F.lit(False),
    )


def impact_values(row: Column, width: int = MODEL_WIDTH) -> Column:
    """The impacts of a full row, a VARIANT, as finite doubles, with null for what is none.

    JSON numbers count, and so do quoted strings holding a decimal number.
    Nulls, other text, booleans, nested values and non-finite numbers do not.
    The text of an item tells them apart, and one call gives those of a whole row.
    """
    texts = F.slice(F.try_variant_get(row, "$", "array<string>"), 2, width)
    numbers = F.transform(texts, lambda text: F.when(text.rlike(_NUMBER_TEXT), text.cast("double")))
    return F.transform(numbers, lambda x: F.when(F.abs(x) < F.lit(float("inf")), x))


def slot_product_id(slot: Column) -> Column:
    """Slot ``j`` of a model row means product ``%02d`` of ``j``."""
    digits = slot.cast("string")
    return F.when(slot < 10, F.concat(F.lit("0"), digits)).otherwise(digits)


def slot_model_key(slot: Column) -> Column:
    """The key the score map uses for slot ``j``: ``product_%02d``."""
    return F.format_string("product_%02d", slot)
