"""Repeat removal and near-duplicate groups against brute force, on small texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.llm import byte_repeats, near_duplicates, word_repeats
from vitrine.llm.components import components

DOCUMENT = "doc_id long, text string"
ODD = [(5, None), (None, None), (7, ""), (8, " \n"), (9, "x"), (9, "y z"), (None, "A b c"), (None, "a b  c")]


def spliced_texts(alphabet, joined, seed, count=150, longest=400):
    """Texts that share stretches of one source, with runs of one letter and random parts between."""
    draw = random.Random(seed)
    source = [draw.choice(alphabet) for _ in range(3000)]
    rows = []
    for _ in range(count):
        parts = []
        for _ in range(draw.randint(0, 4)):
            at, size = draw.randint(0, 2500), draw.randint(1, longest)
            parts += draw.choice([source[at : at + size], [draw.choice(alphabet)] * (size // 2), [draw.choice(alphabet) for _ in range(size // 3)]])
        rows.append((draw.choice([None, *range(100)]), draw.choice(joined).join(parts)))
    return rows + rows[:10] + ODD


def marked(size, starts, window):
    gone = [False] * size
    for start in starts:
        gone[start : start + window] = [True] * window
    return gone


@pytest.mark.parametrize("alphabet,window", [("ab", word_repeats.LEAST_WINDOW), ("a", 50), ("abcdefghijkl", 50)])
def test_repeated_words_match_brute_force(spark, alphabet, window):
    rows = spliced_texts(alphabet, [" ", "\n", "  "], 3, longest=120)
    split = [(word_repeats.LAST if i is None else i, (t or "").split()) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, i), i)
    want = []
    for i, words in split:
        gone = marked(len(words), [k for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i], window)
        want.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    docs = spark.createDataFrame(rows, DOCUMENT).withColumn("text_id", F.lit("clashes"))
    got = [(word_repeats.LAST if r[0] is None else r[0], *r[1:]) for r in word_repeats.without_repeats(docs, window).collect()]
    assert sorted(got) == sorted(want)
    assert any(r[2] for r in want)


@pytest.mark.parametrize("alphabet,options", [("ab", {"least": 128}), ("a", {}), ("abcdefghé \0", {}), ("abcdefghé ", {"group_rows": 3})])
def test_repeated_bytes_match_brute_force(spark, alphabet, options):
    least = options.get("least", byte_repeats.LEAST)
    rows = spliced_texts(alphabet, [""], 4)
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    seen = Counter(data[k : k + least] for _, data in texts for k in range(len(data) - least + 1))
    want = []
    for i, data in texts:
        gone = marked(len(data), [k for k in range(len(data) - least + 1) if seen[data[k : k + least]] > 1], least)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        want.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    got = byte_repeats.without_repeats(spark.createDataFrame(rows, DOCUMENT), **options).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in got) == sorted(want)


def test_cutting_repeats_keeps_columns_and_clean_rows(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=300))
    rows = [(1, "one " + passage, "x"), (2, passage + " two", "y"), (3, "clean", None), (4, passage, "z"), (None, None, "w")]
    cut = byte_repeats.cut_repeats(spark.createDataFrame(rows, DOCUMENT + ", kept string"))
    assert cut.columns == ["doc_id", "text", "kept"]
    assert {(r.doc_id, r.text.strip(), r.kept) for r in cut.collect()} == {(1, "one", "x"), (2, "two", "y"), (3, "clean", None), (None, "", "w")}


def near_copies(seed=5):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    sources = [[draw.choice(words) for _ in range(draw.choice([6, 20, 60, 150, 400]))] for _ in range(25)]
    rows = list(ODD)
    for i in range(300):
        text = list(draw.choice(sources))
        for _ in range(draw.randint(0, max(1, len(text) // 22))):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((100 + i, " ".join(text).upper() if i % 7 == 0 else "\n".join(text)))
    return rows + rows[:20]


def true_groups(rows, shingle):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set())
    holders, above = defaultdict(list), list(range(len(rows)))

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for i, own in enumerate(sets):
        for value in own:
            holders[value].append(i)
    for i, own in enumerate(sets):
        for j, n in Counter(j for value in own for j in holders[value] if j > i).items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                above[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), 10**9), 10**9 if doc_id is None else doc_id)
    return sorted((10**9 if d is None else d, len(sets[i]), least[top(i)]) for i, (d, _) in enumerate(rows))


@pytest.mark.parametrize("block_rows", [near_duplicates.BLOCK_ROWS, 7])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    rows = near_copies()
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCUMENT), 4).collect()
    assert sorted((10**9 if r.doc_id is None else r.doc_id, r.n_shingles, 10**9 if r.component_id is None else r.component_id) for r in got) == true_groups(rows, 4)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, "a"), (2, text + " more", "b"), (2, text + " more", "b"), (7, "another text of its own", "c"), (8, None, "d"), (9, "", "e")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, DOCUMENT + ", _key string"))
    assert kept.columns == ["doc_id", "text", "_key"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8, 9]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (101, 100)], "x long, y long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    for result in (word_repeats.without_repeats(empty), byte_repeats.without_repeats(empty), near_duplicates.near_duplicate_groups(empty)):
        assert result.count() == 0
