"""Byte-level BPE: whole texts to token ids and back.

A text splits into pre-tokens that are encoded independently.  Within one, a
segment tree over the ranks of adjacent pairs holds the leftmost lowest-rank
merge at its root.  A merge changes three leaves and their paths, until the
root says that nothing can merge.  Numpy runs the trees of many pre-tokens side
by side, and each task encodes a distinct pre-token once.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import pieces, read_documents

VOCABULARY_FILE = "byte_bpe_50k.json"
CACHE_WORDS = 400_000  # encoded strings kept between batches; a full cache is emptied
GROUP_CELLS = 1 << 21  # tree cells that are worked on at once
SPACES = r"\t-\r \x85\xa0  -     　"
#: The pre-token pattern of this vocabulary, with white space spelled out.
PRE_TOKEN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
NONE = np.int64(1) << 60

_loaded: dict[bytes, Vocabulary] = {}


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Merge ranks and token bytes of one vocabulary file, with a cache of encoded pre-tokens."""

    def __init__(self, file: bytes):
        content = json.loads(file)
        ids, letters = content["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.byte_ids = np.array([ids[c] for c in letters], dtype=np.int64)
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        to_byte = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(map(to_byte.__getitem__, token))
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.known: dict[str, bytes] = {}

    def leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of the pair in one number, so that a minimum is the leftmost lowest rank."""
        key = (left << 32) | right
        i = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[i] == key, self.ranks[i] * width + at, NONE)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Token ids, as int32 bytes, of words of at most ``width`` bytes, a power of two."""
        n, sizes = len(words), np.array([len(w) for w in words])
        place = np.arange(width)
        inside = place < sizes[:, None]
        symbols = np.zeros((n, width), dtype=np.int64)
        symbols[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(place + 1, (n, 1))
        before = np.tile(place - 1, (n, 1))
        tree = np.full((n, 2 * width), NONE, dtype=np.int64)
        row, at = np.nonzero(place[:-1] + 1 < sizes[:, None])
        tree[row, width + at] = self.leaf(symbols[row, at], symbols[row, at + 1], at, width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])

        def update(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = width + at
            tree[rows, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone, new = after[rows, at], self.merged[rank]
            symbols[rows, at] = new
            symbols[rows, gone] = -1
            inside[rows, gone] = False
            right = after[rows, gone]
            after[rows, at] = right
            some = right < sizes[rows]
            before[rows[some], right[some]] = at[some]
            update(rows, gone, NONE)
            value = np.full(len(rows), NONE)
            value[some] = self.leaf(new[some], symbols[rows[some], right[some]], at[some], width)
            update(rows, at, value)
            left = before[rows, at]
            some = left >= 0
            update(rows[some], left[some], self.leaf(symbols[rows[some], left[some]], new[some], left[some], width))
            rows = rows[tree[rows, 1] < NONE]
        flat = symbols[inside].astype(np.int32).tobytes()
        ends = np.cumsum(inside.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def learn(self, words: list[str]) -> None:
        """Encode pre-tokens that the cache lacks, those of like size together."""
        sized: dict[int, list[str]] = {}
        for word in words:
            sized.setdefault(max(2, 1 << (len(word.encode()) - 1).bit_length()), []).append(word)
        for width, group in sized.items():
            step = max(1, GROUP_CELLS // (2 * width))
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self.known.update(zip(part, self.merge([w.encode() for w in part], width), strict=True))

    def pre_tokens(self, text: str) -> list[str]:
        """Pre-tokens in order; a special token found in the text stays whole."""
        if self.split is None or not self.split.search(text):
            return PATTERN.findall(text)
        out, at = [], 0
        for found in self.split.finditer(text):
            out += [*PATTERN.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return out + PATTERN.findall(text[at:])

    def chunks(self, text: str | None) -> list[str]:
        """Strings to encode one by one: a text cut before its spaces, where no pre-token can cross.

        A space behind other white space may belong to the pre-token before it,
        so such a text stays whole, as does one with a special token.
        """
        if not text:
            return []
        if RAGGED.search(text) or (self.split is not None and self.split.search(text)):
            return self.pre_tokens(text)
        first, *rest = text.split(" ")
        return [*PATTERN.findall(first), *map(" ".__add__, rest)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as int32 bytes; none for a null or empty text."""
        split = [self.chunks(t) for t in texts]
        wanted = set().union(*split)
        if len(self.known) + len(wanted) > CACHE_WORDS:
            self.known.clear()
        for token, i in self.special.items():
            self.known[token] = np.int32(i).tobytes()
        cut = {chunk: PATTERN.findall(chunk) for chunk in wanted if chunk not in self.known}
        self.learn([w for w in set().union(*cut.values()) if w not in self.known])
        self.known.update({chunk: b"".join(map(self.known.__getitem__, words)) for chunk, words in cut.items() if len(words) > 1})
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> list[str]:
        """Texts of the ids between consecutive ``rows``; ids outside the vocabulary have no text."""
        ids = ids.astype(np.int64)
        known = (ids >= 0) & (ids < len(self.sizes))
        ids = np.where(known, ids, 0)
        sizes = np.where(known, self.sizes[ids], 0)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])
        data, bounds = self.bytes[source].tobytes(), ends[rows].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


PATTERN = regex.compile(PRE_TOKEN)
RAGGED = regex.compile(f"[{SPACES}] ")


def vocabulary(file: bytes) -> Vocabulary:
    """The vocabulary of a file's content, built once per worker."""
    if file not in _loaded:
        _loaded[file] = Vocabulary(file)
    return _loaded[file]


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file's content, which tasks get from the driver."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def id_lists(encoded_texts: list[bytes]) -> pa.Array:
    """An array<int> column from int32 bytes."""
    offsets = np.cumsum([0, *map(len, encoded_texts)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(encoded_texts))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_lists(model: Vocabulary, lists: pa.Array) -> pa.Array:
    """The text of each list of token ids."""
    sizes = np.array(lists.value_lengths().fill_null(0), dtype=np.int64)
    values = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    rows, out = np.concatenate([[0], np.cumsum(sizes)]), []
    for i in range(0, len(sizes), 256):
        part = rows[i : i + 257]
        out += model.decode(values[part[0] : part[-1]], part - part[0])
    return pa.array(out, pa.string())


def encoded(text: Column, file: bytes) -> Column:
    """Token ids of a text column as array<int>; a null or empty text has an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists([x for part in pieces(texts) for x in vocabulary(file).encode(part.to_pylist())])

    return encode(text)


def decoded(ids: Column, file: bytes) -> Column:
    """Text of an array<int> column of token ids; empty for a null or empty array."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_lists(vocabulary(file), lists)

    return decode(ids)


def round_trip(text: Column, file: bytes) -> Column:
    """A struct of a text column's token ids and the text decoded from them, made in one pass of one worker."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        model = vocabulary(file)
        ids = id_lists([x for part in pieces(texts) for x in model.encode(part.to_pylist())])
        return pa.StructArray.from_arrays([ids, decode_lists(model, ids)], ["ids", "decoded"])

    return both(text)


def document_tokens(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256.
    """
    file = read_vocabulary(tokenizer_dir)
    both = read_documents(spark, data_dir).select("doc_id", round_trip(F.col("text"), file).alias("t")).select("doc_id", "t.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
