"""Manifests, shards and hard negatives against plain Python versions. All rows are made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm.hard_negatives import mine_hard_negatives
from starhouse.llm.merkle import add_proofs, fold_proof, proof_digest, row_digest
from starhouse.llm.sharding import assign_shards, write_shards

DOCS = "doc_id long, lang string, text string, proof int, slot string"  # the last two clash with results


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of a binary hash tree and each leaf's siblings."""
    paths, level, place = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, p in enumerate(place):
            paths[i] += level[p ^ 1 : (p ^ 1) + 1]
        place, level = [p // 2 for p in place], [digest("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0], ["".join(p) for p in paths]


def plain_proofs(rows):
    """(doc_id, leaf, subroot, root, digest of the siblings) of every row."""
    groups = {}
    for doc, lang, text, *_ in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, lang, text)))
        groups.setdefault(lang, []).append((doc is not None, doc, leaf))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in order:
        groups[lang].sort(key=lambda x: (x[0], x[1] or 0, x[2]))
        trees.append(plain_tree([leaf for *_, leaf in groups[lang]]))
    root, above = plain_tree([subroot for subroot, _ in trees])
    return sorted(
        (str(doc), leaf, subroot, root, digest(path + top))
        for lang, (subroot, paths), top in zip(order, trees, above)
        for (_, doc, leaf), path in zip(groups[lang], paths)
    )


@pytest.mark.parametrize("fanout, block, count", [(2, 1, 45), (4, 2, 259), (16, 4096, 300), (4, 4, 1)])
def test_proofs_match_a_plain_tree(spark, fanout, block, count):
    rng = random.Random(count)
    rows = [(i, rng.choice(["en"] * 6 + ["de", "é", "", None]), rng.choice(["text", "日本", "", None]), 0, None) for i in range(count)]
    rows += [(None, "en", "no id", 0, None), (None, "en", "no id either", 0, None)][: count - 1]
    docs = spark.createDataFrame(rows, DOCS).repartition(3).withColumn("leaf", row_digest(*map(F.col, ("doc_id", "lang", "text"))))
    found = add_proofs(docs, "lang", "doc_id", "leaf", fanout, block)
    assert found.columns == ["doc_id", "lang", "text", "slot", "leaf", "subroot", "root", "proof"]
    got = found.select("*", proof_digest(F.col("proof")).alias("siblings"), fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings) for r in got) == plain_proofs(rows)
    assert all(r.folded == r.root for r in got)


def test_proofs_of_repeated_rows_and_of_none(spark):
    rows = [(1, "en", "same", 0, None)] * 5 + [(2, "en", "other", 0, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = add_proofs(docs, "lang", "doc_id", "leaf", 2, 2)
    assert found.filter(fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 6
    assert add_proofs(docs.limit(0), "lang", "doc_id", "leaf").count() == 0


def test_shards_are_contiguous_and_near_equal(spark, scratch):
    rng = random.Random(5)
    rows = [(i, "en", "x" * rng.randrange(200), 0, "old") for i in range(3000)] + [(None, None, None, None, None)] * 20
    docs = spark.createDataFrame(rows, DOCS).repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    size = F.octet_length("text") + 1
    found = assign_shards(docs, size, 9)
    assert found.columns == ["doc_id", "lang", "text", "proof", "size", "shard", "slot"]
    shards = {}
    for r in found.collect():
        shards.setdefault(r.shard, []).append((r.slot, -1 if r.doc_id is None else r.doc_id, r["size"]))
    assert sorted(shards) == list(range(9))
    ordered = [sorted(shards[s]) for s in range(9)]
    assert [d for s in ordered for _, d, _ in s] == [-1] * 20 + list(range(3000))
    assert all([slot for slot, *_ in s] == list(range(len(s))) for s in ordered)
    totals = [sum(x for *_, x in s) for s in ordered]
    assert max(totals) - min(totals) <= 2 * 200
    written = write_shards(docs, size, 9, f"{scratch}/shards")
    assert written.count() == 3020 and written.select("shard").distinct().count() == 9
    assert assign_shards(docs.limit(0), size, 9).count() == 0
    assert {r.shard for r in assign_shards(docs.limit(5), F.lit(None), 9).collect()} == {0}


def test_runs_of_a_large_partition(spark):
    found = assign_shards(spark.range(0, 200_000, 1, 2), F.lit(1), 4).groupBy("shard").agg(F.min("id"), F.max("id"), F.max("slot"), F.count("*"))
    assert sorted(map(tuple, found.collect())) == [(s, s * 50_000, s * 50_000 + 49_999, 49_999, 50_000) for s in range(4)]


@pytest.mark.parametrize("block_rows", [8192, 60])
def test_hard_negatives_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-40, 90, (400, 12))
    vectors[200:330] = vectors[7]  # many copies tie
    labels = rng.integers(0, 3, 400)
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(None, 1, [1] * 12), (900, None, [1] * 12), (901, 1, None), (902, 1, []), (903, 1, [None] * 12), (910, 1, [5, 5]), (5, 3, [900] * 12)]
    frame = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>")
    expected = []
    for a in range(0, 400, 10):
        scores = vectors @ vectors[a]
        best = np.lexsort((np.arange(400), -scores))
        for p in [i for i in best if i != a and labels[i] == labels[a]][:5]:
            near = [n for n in best if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]][:3]
            expected += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near, 1)]
    found = mine_hard_negatives(frame, F.col("id") % 10 == 0, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == sorted(tuple(map(int, r)) for r in expected)
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
