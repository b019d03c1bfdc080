"""Token counts of whole texts under a subword model, without making their token ids.

No piece of the model reaches over the start of a run of spaces, so a text's
count is the sum over its pre-tokens (a run of spaces and the word behind it).
The pieces of each distinct pre-token of the table are counted once and joined
to every document's pre-token frequencies: those of common ones in place, from
a table of limited size that all tasks get.  The frequencies of all others are
sorted by pre-token, so that equal ones meet and are counted together.

A null or empty text has no tokens.  Texts of any length count in full, repeated
rows each get their own count, and an empty table gives an empty one.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitrine.llm.texts import read_documents

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
COMMON_WORDS = 400_000  # pre-tokens, at most, whose counts every task gets
COMMON_BYTES = 64  # longer pre-tokens are never among them
SPACE_MARK = "▁"  # stands for a space inside the model, in texts too
PRE_TOKENS = re.compile(r" *[^ ]+| +")

_models: dict[bytes, SentencePieceProcessor] = {}


def pre_tokens(text: str) -> list[str]:
    """Split into strings that the model encodes independently; each lacks the one leading space it adds itself."""
    text = text.replace(SPACE_MARK, " ")
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    return [word[1:] for word in PRE_TOKENS.findall(" " + text)] if text else []


def frequent_words(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Pre-tokens that make up more than one in ``limit`` of a batch's pairs of document and pre-token, with their pairs.

    A row without a word gives the number of all pairs.
    """
    for batch in batches:
        held: Counter[str] = Counter()
        for text in batch["text"]:
            held.update(set(pre_tokens(text.as_py() or "")))
        total = held.total()
        often = [(w, n) for w, n in held.items() if n > 1 and n * limit > total and len(w) <= COMMON_BYTES]
        words, pairs = zip((None, total), *often, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(pairs, pa.int64())], ["word", "pairs"])


def piece_count(word: Column, model: bytes) -> Column:
    """The number of pieces of a pre-token column; equal ones of a batch are counted once, a null is 1."""

    @F.arrow_udf("int")
    def counted(words: pa.Array) -> pa.Array:
        if model not in _models:
            _models[model] = SentencePieceProcessor(model_proto=model)
        coded = words.dictionary_encode()
        pieces = _models[model].encode(coded.dictionary.to_pylist(), num_threads=1)
        sizes = pa.array([len(p) or 1 for p in pieces], pa.int32())  # the empty pre-token is a space at a text's end
        return sizes.take(coded.indices).fill_null(1)

    return counted(word)


def frequencies(text: Column, common: dict[str, int]) -> Column:
    """How often each pre-token occurs in a text, as an array of word and times.

    Common ones are summed up in the first item, which has no word and whose
    ``times`` are tokens.
    """

    @F.arrow_udf("array<struct<word:string,times:bigint>>")
    def split(texts: pa.Array) -> pa.Array:
        words, times, ends = [], [], [0]
        for text in texts:
            first, known = len(words), 0
            words.append(None)
            times.append(0)
            for word, n in Counter(pre_tokens(text.as_py() or "")).items():
                size = common.get(word)
                if size is None:
                    words.append(word)
                    times.append(n)
                else:
                    known += n * size
            times[first] = known
            ends.append(len(words))
        items = pa.StructArray.from_arrays([pa.array(words, pa.string()), pa.array(times, pa.int64())], ["word", "times"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)

    return split(text)


def common_counts(docs: DataFrame, model: bytes, limit: int) -> dict[str, int]:
    """Piece counts of common pre-tokens, those that make up more than one in ``limit`` of all pairs; fewer than ``limit``."""
    if not limit:
        return {}
    found = docs.select("text").mapInArrow(lambda batches: frequent_words(batches, limit), "word string, pairs bigint")
    totals = found.groupBy("word").agg(F.sum("pairs").alias("pairs")).persist()
    try:
        pairs = totals.filter("word is null").select("pairs").first()
        common = totals.filter(F.col("word").isNotNull() & (F.col("pairs") * limit > (pairs[0] if pairs else 0)))
        table = common.select("word", piece_count(F.col("word"), model).alias("pieces")).toArrow()
    finally:
        totals.unpersist()
    return dict(zip(table["word"].to_pylist(), table["pieces"].to_pylist(), strict=True))


def with_token_counts(docs: DataFrame, model_path: str, column: str, common_words: int = COMMON_WORDS) -> DataFrame:
    """``docs`` with each text replaced by its token count, as ``column``.

    Rows are told apart by their place in the input, so ``docs`` should come
    straight from a table.  At most ``common_words`` pre-tokens are common; no
    other one is frequent enough to be a hot key.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    common = common_counts(docs, model, common_words)
    others = {f"c{i}": c for i, c in enumerate(c for c in docs.columns if c not in ("text", column))}
    named = docs.select(F.monotonically_increasing_id().alias("row"), frequencies(F.col("text"), common).alias("items"), *[F.col(f"`{c}`").alias(k) for k, c in others.items()])
    rows = named.select("row", *others, F.inline("items"))
    # A document's other columns travel with its first item alone.
    slim = rows.select("row", "word", "times", *[F.when(F.col("word").isNull(), F.col(k)).alias(k) for k in others])
    met = slim.repartition(F.when(F.col("word").isNull(), F.col("row")).otherwise(F.xxhash64("word"))).sortWithinPartitions("word")
    counted = met.withColumn("tokens", F.col("times") * piece_count(F.col("word"), model))
    summed = counted.groupBy("row").agg(F.sum("tokens").alias("tokens"), *[F.first(k, ignorenulls=True).alias(k) for k in others])
    return summed.select(*[F.col(k).alias(c) for k, c in others.items()], F.col("tokens").alias(column))


def document_token_counts(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document: doc_id, n_bytes, n_tokens, over_limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = with_token_counts(read_documents(spark, data_dir).select("doc_id", size, "text"), path, "n_tokens")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
