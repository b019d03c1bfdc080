"""Packing of tokenized documents into training sequences of a fixed length.

Every document gives pieces of at most one sequence; only a document longer
than a sequence is cut.  Pieces are dealt into groups of bounded size, and each
group is packed by one task: best fit first, then a local search that moves and
exchanges pieces between sequences with room left.  Each step makes the fuller
sequence fuller still, so the room collects in few sequences until some are
empty.  The emptiest sequence of every group is then opened again, and those
pieces are packed together in the next, much smaller round.

Edge cases: a null or empty text is a document of only the closing token.
Repeated rows are packed once each.  A text of any length is tokenized whole.
An empty table gives no sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.byte_bpe import byte_letters
from vitrine.llm.texts import pieces as row_runs
from vitrine.llm.texts import read_documents, stored

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
CLOSING_ID = 0
GROUP_PIECES = 10_000  # pieces that one task packs at a time
CACHE_WORDS = 500_000  # words whose ids a worker keeps
CACHED_LENGTH = 64  # longer words are encoded each time they occur

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# Words of these characters are composed already and lower-cased one by one, so they need no normalizer.
PLAIN = regex.compile("[!-~À-ÿ]+")

_loaded: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Token ids of whole texts, by a tokenizer whose tokens never span white space.

    Each distinct word is encoded once and its ids are kept for later batches.
    A full cache keeps the words of the batch at hand, the frequent ones among
    them.  Plain words go straight to the merge model; all others, and those
    with a special token, take the library's whole path.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        parsed = json.loads(content)
        self.split = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in parsed["added_tokens"]))
        letters = byte_letters()
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        known, merges, others = self.known, self.library.model.tokenize, []
        for word in words:
            if not PLAIN.fullmatch(word) or self.special.search(word):
                others.append(word)
                continue
            ids = b""
            for piece in self.split.findall(word.lower()):
                part = known.get(piece)
                if part is None:
                    part = array("I", [t.id for t in merges(piece.translate(self.letters))]).tobytes()
                    known[piece] = part
                ids += part
            known[word] = ids
        for word, ids in zip(others, self.library.encode_batch(others, add_special_tokens=False), strict=True):
            known[word] = array("I", ids.ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as 32-bit integers; none for a null or empty text."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        if len(self.known) > CACHE_WORDS:
            self.known = {word: self.known[word] for word in words if word in self.known}
        new = words.difference(self.known)
        self.learn(new)
        out = [b"".join(map(self.known.__getitem__, row)) for row in split]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return out


def word_tokenizer(content: str) -> WordTokenizer:
    """The tokenizer of a file's content, built once per worker."""
    if content not in _loaded:
        _loaded[content] = WordTokenizer(content)
    return _loaded[content]


def document_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32, and on request token_ids.

    A document's ids end with the closing token.  ids_crc32 is the checksum of
    the piece's ids as little-endian 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    closing = np.array([CLOSING_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in row_runs(batch.column("text")):
                owners = batch.column("doc_id")[at : at + len(run)].to_pylist()
                at += len(run)
                rows = []
                for owner, ids in zip(owners, word_tokenizer(vocabulary).encode(run.to_pylist()), strict=True):
                    ids += closing
                    for i in range(0, len(ids), 4 * size):
                        part = ids[i : i + 4 * size]
                        rows.append((owner, i // (4 * size), i // 4, len(part) // 4, zlib.crc32(part), part))
                columns = list(zip(*rows, strict=True)) or [[]] * 6
                arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3], strict=False)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays.append(pa.array([np.frombuffer(p, "<i4") for p in columns[5]], pa.list_(pa.int32())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECE_SCHEMA + (", token_ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Bins:
    """Pieces of one group in sequences of ``size`` tokens, by the lengths of the pieces."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths, size
        self.members: list[list[int]] = []
        self.room: list[int] = []
        self._best_fit()

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence that still takes it."""
        with_room: list[list[int]] = [[] for _ in range(self.size + 1)]
        rooms = 0  # bit r is set while some sequence has room for exactly r more tokens
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            need = int(self.lengths[i])
            fitting = rooms >> need
            if fitting:
                room = need + (fitting & -fitting).bit_length() - 1
                b = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
                self.members[b].append(i)
            else:
                room, b = self.size, len(self.members)
                self.members.append([i])
                self.room.append(0)
            self.room[b] = room - need
            if self.room[b]:
                with_room[self.room[b]].append(b)
                rooms |= 1 << self.room[b]

    def improve(self) -> None:
        """Exchange pieces between sequences with room while that fills the fuller one further.

        The emptiest sequence gives first.  It moves a piece away, or exchanges
        one or two of its pieces for one shorter in sum, and takes the exchange
        that fills the other sequence best.  A sequence from which nothing
        improves is left alone.  Every exchange raises the sum of squared
        fills, so the search ends.
        """
        open_bins = {b for b, room in enumerate(self.room) if room}
        while len(open_bins) > 1:
            giver = max(open_bins, key=lambda b: (self.room[b], b))
            open_bins.discard(giver)
            # One row per piece of another open sequence that may come back in exchange; -1 is none.
            swaps = [(b, i) for b in sorted(open_bins) for i in (-1, *self.members[b])]
            takers = np.array([b for b, _ in swaps])
            back = np.array([i for _, i in swaps])
            back_length = np.where(back < 0, 0, self.lengths[back])
            room = np.array(self.room)[takers]
            while self.members[giver]:
                best = self._best_exchange(giver, back_length, room)
                if best is None:
                    break
                given, at = best
                taker, returned = int(takers[at]), int(back[at])
                for i in given:
                    self.members[giver].remove(i)
                    self.members[taker].append(i)
                if returned >= 0:
                    self.members[taker].remove(returned)
                    self.members[giver].append(returned)
                gain = int(self.lengths[given].sum() - back_length[at])
                self.room[taker] -= gain
                self.room[giver] += gain
                # The changed sequence leaves this giver's list; its other pieces are tried again with the next giver.
                room[takers == taker] = 0
                if not self.room[taker]:
                    open_bins.discard(taker)

    def _best_exchange(self, giver: int, back_length: np.ndarray, room: np.ndarray) -> tuple[list[int], int] | None:
        own = self.members[giver]
        offers = {int(self.lengths[i]): [i] for i in own}
        for a in range(len(own)):
            for b in range(a):
                offers.setdefault(int(self.lengths[own[a]] + self.lengths[own[b]]), [own[a], own[b]])
        best, left = None, self.size
        for length, given in sorted(offers.items(), reverse=True):
            gain = length - back_length
            after = np.where((gain > 0) & (gain <= room), room - gain, self.size)
            at = int(after.argmin())
            if after[at] < left:
                best, left = (given, at), int(after[at])
            if left == 0:
                break
        return best


def _pack_group(size: int, round_id: int):
    """Pack one group's rows: adds sequence_id, offset, and whether the row is in the sequence to open again."""

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        lengths = rows.column("length").to_numpy()
        bins = Bins(lengths, size)
        bins.improve()
        kept = [(m, r) for m, r in zip(bins.members, bins.room, strict=True) if m]
        emptiest = max(range(len(kept)), key=lambda b: kept[b][1])
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for b, (members, _) in enumerate(kept):
            sequence[members] = b
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        opened = (sequence == emptiest) & (kept[emptiest][1] > 0)
        first = (round_id << 56) + (key[0].as_py() << 24)
        rows = rows.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence + first))
        return rows.append_column("offset", pa.array(offset)).append_column("_open", pa.array(opened))

    return pack


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence each one goes to and its place there: sequence_id, offset.

    pieces: a stored table with the columns of ``document_pieces`` (without
    ids), each of at most ``size`` tokens.  Rows are dealt to groups at random
    with a fixed seed, so no key, however frequent, makes a group large.
    """
    schema = f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint, _open boolean"
    done, left, round_id = [], pieces, 0
    while True:
        groups = max(1, left.count() // group_pieces)
        dealt = left.withColumn("_group", F.floor(F.rand(round_id) * groups))
        result = stored(dealt.groupBy("_group").applyInArrow(_pack_group(size, round_id), schema))
        if groups == 1:
            done.append(result)
            break
        done.append(result.filter("not _open"))
        left, round_id = result.filter("_open").drop("sequence_id", "offset", "_open"), round_id + 1
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionAll(more)
    return whole.drop("_open")


def training_sequences(spark: SparkSession, docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: sequence_id, doc_ids and token_ids in order."""
    pieces = stored(document_pieces(docs, tokenizer_path, size, with_ids=True).withColumn("piece_id", F.monotonically_increasing_id()))
    # Packing needs lengths alone: the row number stands for the document until the ids are joined back.
    places = packed(pieces.select(F.col("piece_id").alias("doc_id"), "piece", "start", "length", "ids_crc32"), size)
    placed = pieces.join(places.select(F.col("doc_id").alias("piece_id"), "sequence_id", "offset"), "piece_id")
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return placed.groupBy("sequence_id").agg(members.alias("m")).select("sequence_id", F.col("m.doc_id").alias("doc_ids"), F.flatten("m.token_ids").alias("token_ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return packed(stored(document_pieces(read_documents(spark, data_dir), path)))
