"""Tokens, classifiers, benchmark passages, exact search and sharding on rows made up for the tests."""

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.support import scale_dir
from vitrine.llm import byte_bpe, decontamination, knn_join, quality, shard_table, token_counts, toxicity
from vitrine.llm.texts import held_out

PIECES = [*"ab \n\t▁é  漢🙂\x00\x1c\x85\xa0'<s>|_=0129²", "the ", " and", "<|endoftext|>", "<s>", "'s", "'re", "  ", "▁▁", "aaaa"]


def odd_texts(count=3000):
    draw = random.Random(1)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(count)] + ["a" * 3000, "=" * 777, " " * 500, "", None]


def test_byte_bpe_matches_the_library(spark):
    texts, file = odd_texts(), byte_bpe.read_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", byte_bpe.encoded(F.col("text"), file).alias("ids"))
    got = {r.i: (r.ids, r.text) for r in rows.select("i", "ids", byte_bpe.decoded(F.col("ids"), file).alias("text")).collect()}
    want = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [got[i] for i in range(len(texts))] == [(ids, t or "") for ids, t in zip(want, texts, strict=True)]


@pytest.mark.parametrize("common_words", [0, 20, token_counts.COMMON_WORDS])
def test_token_counts_match_the_library(spark, common_words):
    texts, path = odd_texts(), os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    library = SentencePieceProcessor(model_file=path)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "row int, text string, word string")
    counted = token_counts.with_token_counts(rows, path, "n", common_words)
    assert counted.columns == ["row", "word", "n"]
    assert {r.row: r.n for r in counted.collect()} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_token_counts_of_a_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    n = len(SentencePieceProcessor(model_file=path).encode("some é words"))
    rows = [(1, "some é words"), (1, "some é words"), (None, "some é words"), (2, None), (3, ""), (4, "word " * 5000)]
    for name, table in (("full", rows), ("none", [])):
        spark.createDataFrame(table, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    found = sorted(token_counts.document_token_counts(spark, f"{tmp_path}/full").collect(), key=str)
    assert [tuple(r) for r in found if r.doc_id != 4] == [(1, 13, n, False), (1, 13, n, False), (2, 0, 0, False), (3, 0, 0, False), (None, 13, n, False)]
    assert [r.over_limit for r in found if r.doc_id == 4] == [True]
    assert token_counts.document_token_counts(spark, f"{tmp_path}/none").count() == 0


def best_segment(scores):
    return max((sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=0)


def test_segments_are_maximal():
    draw = random.Random(2)
    assert toxicity.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    for _ in range(200):
        scores = np.array([draw.randint(-4, 4) for _ in range(draw.randint(0, 14))], dtype=float)
        found = toxicity.segments(scores)
        assert max((t for _, _, t in found), default=0) == max(0, best_segment(scores))
        assert all(total == scores[a:b].sum() > 0 for a, b, total in found)
        assert all(a[1] <= b[0] for a, b in zip(found[:-1], found[1:], strict=True))


def test_segments_of_falling_totals_take_linear_time():
    scores = np.tile([1.0, -2.0], 200_000)
    started = time.perf_counter()
    assert len(toxicity.segments(scores)) == 200_000
    assert time.perf_counter() - started < 10


@pytest.mark.parametrize("job,label,least", [(toxicity.document_toxicity, "toxic", 0.85), (quality.document_quality, "quality", 0.9)])
def test_classifiers_on_held_out_documents(spark, job, label, least):
    data = scale_dir("sf0.1")
    scored = job(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").filter("held_out").select(label, "predicted", "score").collect()
    counts = Counter((r[label], r.predicted) for r in scored)
    assert all(0 <= r.score <= 1 for r in scored)
    for value in (0, 1):
        assert counts[value, value] >= least * (counts[value, 0] + counts[value, 1])


def test_classifiers_take_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "some words"), (3, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert [r[0] for r in docs.select(toxicity.toxic_passages(F.col("text"), model)["score"] < 0.5).collect()] == [True] * 4
    weights = quality.fit_quality(docs, labels)
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score(F.col("text"), weights)).collect())
    assert not docs.select(held_out(F.lit(None).cast("long"))).first()[0]


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    draw = random.Random(3)
    for _ in range(300):
        item, text = (bytes(draw.choices(b"abc", k=draw.randint(1, n))) for n in (20, 40))
        assert decontamination.best_match(item, text)[0] == edit_distance_inside(item, text)


def test_benchmark_passages_are_found_with_few_edits(spark):
    draw = random.Random(4)
    item = "".join(draw.choices("abcdefghij klmnop", k=200))
    edits = decontamination.edit_budget(200)

    def changed(n):
        at = set(draw.sample(range(5, 195), n))
        return "".join("#" if i in at else c for i, c in enumerate(item))

    texts = {1: item, 2: "before " + item.upper() + " behind", 3: "x" * 50 + changed(edits), 4: changed(3 * edits), 5: "clean", 6: "", 7: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, "short"), (12, None), (None, item), (10, item)], "item_id long, text string")
    found = decontamination.with_matches(docs, benchmark, "matches").select("doc_id", F.inline("matches")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 10, 0), (2, 10, 0), (3, 10, edits)}
    assert decontamination.with_matches(docs, benchmark.limit(0), "matches").filter("size(matches) = 0").count() == 7


@pytest.mark.parametrize("block_rows,query_rows", [(knn_join.BLOCK_ROWS, knn_join.QUERY_ROWS), (50, 7)])
def test_exact_search_matches_brute_force(spark, block_rows, query_rows):
    draw = np.random.default_rng(5)
    vectors = {i: draw.integers(-9, 10, 6).tolist() for i in range(400)}
    vectors |= {i: [3, 3, 3, 3, 3, 3] for i in range(400, 600)} | {600: [9, 9]}
    rows = spark.createDataFrame([*vectors.items(), (None, [1] * 6), (601, None)], "vec_id long, vector array<long>")
    found = knn_join.top_k(rows.filter("vec_id % 20 = 0"), rows, 5, pivots=8, block_rows=block_rows, query_rows=query_rows).collect()
    wide = {i: np.array(v + [0] * (6 - len(v))) for i, v in vectors.items()}
    want = set()
    for q in range(0, 601, 20):
        best = sorted((-int(wide[q] @ v), i) for i, v in wide.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want


def test_repeated_query_rows_do_not_hide_the_matches(spark, tmp_path):
    draw = np.random.default_rng(8)
    vectors = {i: draw.normal(size=4).tolist() for i in range(40)}
    rows = [(0, vectors[0])] * 12 + [(i, v) for i, v in vectors.items() if i] + [(41, [float("nan")] * 4), (42, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = [tuple(r) for r in knn_join.nearest_embeddings(spark, str(tmp_path)).orderBy("rank").collect()]
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    best = sorted((-int(whole[0] @ whole[i]), i) for i in range(1, 40))[:5]
    assert found == [(0, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]


def test_vectors_with_bad_components_take_no_part(spark):
    rows = spark.createDataFrame([([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([1.0],)], "v array<float>")
    assert [r[0] for r in rows.select(knn_join.usable(F.col("v"))).collect()] == [False, False, False, False, True]


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = shard_table.fill_table(names, 1009)
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    smaller = shard_table.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, smaller, strict=True) if a != 9)
    assert moved < 0.15 * 1009
    with pytest.raises(ValueError, match="not prime"):
        shard_table.fill_table(names, 1000)


def test_rows_are_placed_by_key(spark, tmp_path):
    rows = spark.createDataFrame([(i % 50, f"t{i}", "old") for i in range(200)] + [(None, f"n{i}", "old") for i in range(50)], "doc_id long, text string, shard string")
    placed = shard_table.place_rows(rows, ["doc_id"], ["a", "b", "c"], 101, without_key=["text"])
    assert placed.count() == 250
    assert placed.filter("doc_id is not null").groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).filter("n > 1").count() == 0
    assert placed.filter("doc_id is null").select("shard").distinct().count() == 3
    shard_table.write_shards(placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 250
