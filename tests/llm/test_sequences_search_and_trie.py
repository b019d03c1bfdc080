"""Sequence packing, ranked search and the conversation trie against brute force, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import conversation_trie, ranked_search, sequence_packing

DOCUMENTS = "doc_id bigint, text string, offset string"  # one column has the name of a result column
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.VOCABULARY_FILE)
WORDS = ["The", "naïve", "cat's", "sat.", "漢字", "é", "İ", "<|endoftext|>", "x\ty", "a b", "\n", "", "12,5", "🙂", "ΣΑΣ", "ß×", "\x1c"]


def write_documents(spark, folder, rows, schema=DOCUMENTS):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def odd_documents(count=300):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=draw.choice([0, 1, 3, 40, 400, 700]))) for _ in range(count)]
    return [(i, t, "x") for i, t in enumerate([*texts, None, "", "word " * 5000, "a" * 9000])] + [(0, texts[0], "x")] * 3


def test_packed_pieces_are_the_documents_and_sequences_are_gapless(spark, tmp_path):
    docs = odd_documents()
    library = Tokenizer.from_file(VOCABULARY)
    rows = sequence_packing.packed_documents(spark, write_documents(spark, tmp_path, docs)).collect()
    want = Counter()
    for doc_id, text, _ in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for i in range(0, len(ids), 2048):
            part = np.array(ids[i : i + 2048], "<u4")
            want[doc_id, i // 2048, i, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(sum(n for _, n in places) <= 1024 for places in sequences.values()) <= 1  # two such would fit in one


def test_rounds_of_packing_lose_no_piece_and_little_room(spark):
    draw = random.Random(6)
    rows = [(i, 0, 0, draw.randint(1, 900), i) for i in range(3000)]
    pieces = spark.createDataFrame(rows, sequence_packing.PIECE_SCHEMA)
    got = sequence_packing.packed(pieces, group_pieces=200).collect()
    assert sorted(tuple(r)[:5] for r in got) == rows
    assert len({r.sequence_id for r in got}) <= math.ceil(sum(r[3] for r in rows) / 2048) + 3


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    lengths = np.array([6, 5, 4, 4, 3, 3, 3, 2])
    for size in (10, 11, 15):
        bins = sequence_packing.Bins(lengths, size)
        before = sum((size - r) ** 2 for r in bins.room)
        bins.improve()
        assert sorted(i for m in bins.members for i in m) == list(range(len(lengths)))
        assert all(size - r == lengths[m].sum() <= size for m, r in zip(bins.members, bins.room, strict=True) if m or r < size)
        assert sum((size - r) ** 2 for r in bins.room) >= before
    draw = random.Random(9)
    for _ in range(50):  # six full sequences, cut up at random
        cut = [sorted([0, *draw.sample(range(1, 40), 3), 40]) for _ in range(6)]
        exact = np.array([b - a for c in cut for a, b in zip(c[:-1], c[1:], strict=True)])
        bins = sequence_packing.Bins(exact, 40)
        bins.improve()
        assert 6 <= sum(1 for m in bins.members if m) <= 7


def test_training_sequences_hold_the_ids_of_their_documents(spark):
    docs = odd_documents(40)
    library = Tokenizer.from_file(VOCABULARY)
    made = sequence_packing.training_sequences(spark, spark.createDataFrame(docs, DOCUMENTS), VOCABULARY, size=512).collect()
    assert all(len(s.token_ids) <= 512 for s in made)
    want = Counter(i for _, text, _ in docs for i in [*library.encode(text or "", add_special_tokens=False).ids, 0])
    assert Counter(i for s in made for i in s.token_ids) == want


def ranked_by_hand(docs, items, size=20):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    found = [(d, Counter(split(t)), len(split(t))) for d, t, _ in docs]
    n_docs, n_terms = sum(n > 0 for *_, n in found), sum(n for *_, n in found)
    holding = Counter(t for _, c, _ in found for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, tf, n in found:
            m = 75 + (25 * n * n_docs) // n_terms
            weights = ((math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))), tf[t]) for t in split(text))
            scored.append((-sum(w * ((10**9 * k) // (1000 * k + 12 * m)) for w, k in weights), doc_id))
        out += [(item_id, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:size]) if s < 0]
    return out


@pytest.mark.parametrize("postings", [50, 2_000_000])
def test_ranked_search_equals_scoring_every_document(spark, tmp_path, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "A-b", "x_y", "\x85q", "İ"]
    docs = [(i, " ".join(draw.choices(words, weights=range(1, len(words) + 1), k=draw.randint(0, 60))), "x") for i in range(400)]
    docs += [(i, docs[3][1], "x") for i in range(400, 440)] + [(500, None, "x"), (501, "", "x"), (502, "w1 " * 9000, "x")]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(0, 12)))) for i in range(30)] + [(90, None), (91, "absent"), (92, "w1 w1 w1")]
    data = write_documents(spark, tmp_path, docs)
    spark.createDataFrame([*items, items[0]], "item_id bigint, text string").write.parquet(f"{data}/benchmark.parquet")
    got = [tuple(r) for r in ranked_search.benchmark_sources(spark, data).collect()]
    assert sorted(got) == sorted(ranked_by_hand(docs, items))


def test_items_in_several_blocks(spark):
    docs = spark.createDataFrame([(i, f"w{i} w{i % 7}", "x") for i in range(50)], DOCUMENTS)
    items = spark.createDataFrame([(i, f"w{i}") for i in range(20)], "item_id bigint, text string")
    blocks = list(ranked_search.item_blocks(items, block_terms=6))
    assert len(blocks) == 4 and sorted(i for b in blocks for i, _ in b) == list(range(20))
    whole = sorted(tuple(r) for r in ranked_search.search_items(docs, items).collect())
    assert whole == sorted(tuple(r) for b in blocks for r in ranked_search.best_documents(docs, b).collect())


def trie_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        convs = sorted(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(convs) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((convs[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return out


@pytest.mark.parametrize("seed,ranges", [(0, 1), (1, 6), (2, 6), (3, 40)])
def test_trie_equals_one_built_by_hand(spark, tmp_path, monkeypatch, seed, ranges):
    monkeypatch.setattr(conversation_trie, "LIST_IDS", 7)
    draw = random.Random(seed)
    rows, kept = [], {}
    for conv_id in range(330):
        turns = [(draw.choice(["user", "bot", None]), draw.choice(["x", "yy", "é🙂", None])) for _ in range(draw.choice([0, 1, 2, 3, 7]))]
        if draw.random() < 0.4:
            turns = [("user", "same")] * 3  # a large group of copies
        rows += [(conv_id, i or None, role, text, "x") for i, (role, text) in enumerate(turns)]
        if turns:
            kept[conv_id] = [(role or "", text or "") for role, text in turns]
    rows.append((None, 1, "user", "no id", "x"))
    built = {}
    for conv_id, turns in kept.items():
        taken = zlib.crc32(str(conv_id).encode()) % 6
        built[conv_id] = kept.get(conv_id - conv_id % 100, [])[:taken] + turns[taken:]
    draw.shuffle(rows)
    schema = "conv_id bigint, turn bigint, role string, text string, depth string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/conversations.parquet")
    settings = {"spark.sql.shuffle.partitions": ranges, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = [tuple(r) for r in conversation_trie.conversation_nodes(spark, str(tmp_path)).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(str, got)) == sorted(map(str, trie_by_hand(built)))


def test_empty_tables(spark, tmp_path):
    data = write_documents(spark, tmp_path, [])
    spark.createDataFrame([(1, "a b")], "item_id bigint, text string").write.parquet(f"{data}/benchmark.parquet")
    spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string").write.parquet(f"{data}/conversations.parquet")
    for job in (sequence_packing.packed_documents, ranked_search.benchmark_sources, conversation_trie.conversation_nodes):
        assert job(spark, data).collect() == []
    docs, items = spark.createDataFrame([(1, "a", "x")], DOCUMENTS), spark.createDataFrame([], "item_id bigint, text string")
    assert ranked_search.search_items(docs, items).collect() == []
