"""Groups of near-duplicate texts by a set similarity join over chosen paths.

A text is the set of its distinct runs of `shingle` words, letters A-Z in lower case. Two texts
are linked when their sets have a Jaccard similarity of at least `similarity`, confirmed on
the full sets. Groups are the connected components of the links.

Each of several independent trees branches the texts recursively: a node picks one of the
minwise tokens at random and sends each text to the child named by its token. Two texts of
similarity s stay together over two levels with probability s**2, so 16 trees miss a pair at
0.8 less than once in ten million, if tokens were unlimited. Nodes of bounded size are compared
exhaustively by one task. Larger ones are compared in blocks, each together with the same few
representatives. Where that links most of a node into one group, only the rest is held against
the group and goes on; any other large node branches on, into several children.

Texts with equal sets are one member of the trees, however many there are, and nodes with
the same members are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.components import connected_components
from starhouse.llm.frames import stored, with_results
from starhouse.llm.words import in_slices, mix, span_hashes, split_words

TOKENS = 48
LEVELS = 2
CHILDREN = 4
MOST_LEVELS = 10
REPRESENTATIVES = 32
_SALT = mix(np.arange(1, TOKENS + 1, dtype=np.uint64), 7)
_ODD = mix(np.arange(1, TOKENS + 1, dtype=np.uint64), 8) | np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct word runs, and where each text's begin."""
    words = split_words(pc.ascii_lower(texts))
    hashes, n = words.hashes(), np.diff(words.first)
    runs = np.where(n < shingle, np.minimum(n, 1), n - shingle + 1)
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    found = span_hashes(hashes, at, at + np.repeat(np.minimum(n, shingle), runs))
    for a, b in zip(first[:-1], first[1:]):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[first[:-1][runs > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[first]


def _set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values, 9))])
    return mix(sums[first[1:]] - sums[first[:-1]], 10).view(np.int64)


def _describe(shingle: int, trees: int):
    """For each text: the size and id of its set, its minwise tokens and its node in each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values, first = shingle_sets(batch.column("text"), shingle)
            sizes = np.diff(first)
            filled = np.flatnonzero(sizes)
            tokens = np.zeros((len(sizes), TOKENS), np.uint64)
            if len(filled):
                for k in range(TOKENS):
                    tokens[filled, k] = np.minimum.reduceat((values ^ _SALT[k]) * _ODD[k], first[filled])
            nodes = np.repeat(mix(np.arange(1, trees + 1, dtype=np.uint64), 11)[None], len(sizes), 0)
            for _ in range(LEVELS):
                chosen = np.take_along_axis(tokens, (nodes % np.uint64(TOKENS)).astype(np.int64), 1)
                nodes = mix(nodes ^ chosen, 12)
            empty = sizes == 0
            lists = lambda x, kind: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(kind))
            columns = [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(_set_ids(values, first), mask=empty),
                lists((tokens >> np.uint64(32)).astype(np.uint32).view(np.int32), pa.int32()),
                lists(nodes.view(np.int64), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "tokens", "nodes"])

    return run


def _node_sizes(members: DataFrame) -> DataFrame:
    """Nodes with two sets or more, one for each distinct list of members."""
    roster = [F.bit_xor(F.xxhash64("set_id")).alias("r1"), F.bit_xor(F.xxhash64(F.lit(1), "set_id")).alias("r2")]
    sizes = members.groupBy("node").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("load"), *roster)
    return sizes.filter("n_sets > 1").groupBy("n_sets", "load", "r1", "r2").agg(F.min("node").alias("node"))


def _one_each(frame: DataFrame, key: str) -> DataFrame:
    """`frame`, which has one row for each `key`, in a form that tells Spark so.

    Otherwise Spark takes a join with stored rows to be as large as the product of both sides. Over
    the levels, each built from the last, these numbers alone would fill the driver's memory."""
    return frame.dropDuplicates([key])


def _blocks(n_sets: Column, load: Column, node_sets: int, node_load: int) -> Column:
    """Into how many blocks so many sets and word runs go, if two blocks are to fit one task."""
    return F.greatest(F.lit(1), F.ceil(2 * F.greatest(n_sets / node_sets, load / node_load))).cast("int")


def _others(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")


def _in_blocks(members: DataFrame, node_sets: int, node_load: int) -> DataFrame:
    """(node, set_id): each member of large nodes in one block, and a few representatives in every block."""
    blocks = _blocks(F.col("n_sets"), F.col("load"), node_sets, node_load)
    one_in = F.ceil(F.greatest(F.col("n_sets") / REPRESENTATIVES, 4 * F.col("load") / node_load))
    stands = F.pmod(F.xxhash64("node", "set_id"), one_in) == 0
    own = F.array(F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
    block = F.explode(F.when(stands, F.sequence(F.lit(0), blocks - 1)).otherwise(own)).alias("block")
    return members.select("node", "set_id", block).select(F.xxhash64("node", "block").alias("node"), "set_id")


def _with_main_group(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of large nodes with n_main and main_load of the largest linked group of their node, and whether they are outside it."""
    roots = _one_each(connected_components(links).withColumnRenamed("id", "set_id"), "set_id")
    rooted = members.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = rooted.groupBy("node", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("load"))
    main = groups.groupBy("node").agg(F.max(F.struct("n", "load", "root")).alias("main"))
    found = rooted.join(main, "node").withColumn("outside", F.col("root") != F.col("main.root"))
    return found.select(*members.columns, "outside", F.col("main.n").alias("n_main"), F.col("main.load").alias("main_load"))


def _rest_with_group(members: DataFrame, node_sets: int, node_load: int) -> DataFrame:
    """(node, set_id) in which every set outside its node's main group meets every set of that group."""
    outside = _blocks(F.col("n_sets") - F.col("n_main"), F.col("load") - F.col("main_load"), node_sets, node_load)
    inside = _blocks(F.col("n_main"), F.col("main_load"), node_sets, node_load)
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("outside"), outside).otherwise(inside)).cast("int").alias("own")
    met = members.filter("n_main < n_sets").select("node", "set_id", "outside", own, _others(F.when(F.col("outside"), inside).otherwise(outside)))
    pair = F.when(F.col("outside"), F.struct(F.col("own").alias("a"), F.col("other").alias("b"))).otherwise(F.struct(F.col("other").alias("a"), F.col("own").alias("b")))
    return met.select(F.xxhash64("node", F.lit("rest"), pair).alias("node"), "set_id")


def _links(described: DataFrame, compare: Callable[[DataFrame], DataFrame], node_sets: int, node_load: int) -> DataFrame:
    """Links between sets; `compare` finds those within nodes, which get at most about `node_sets` sets and `node_load` word runs."""
    sets = described.filter("set_id is not null")
    members = sets.select("set_id", "n_shingles", F.explode("nodes").alias("node")).distinct()
    is_large = (F.col("n_sets") > node_sets) | (F.col("load") > node_load)
    found, links = [], []
    for level in range(MOST_LEVELS + 1):
        sizes = stored(_node_sizes(members))
        found.append(members.join(sizes.filter(~is_large), "node", "left_semi").select("node", "set_id"))
        large = sizes.filter(is_large)
        if large.isEmpty():
            break
        members = members.join(_one_each(large.select("node", "n_sets", "load"), "node"), "node")
        if level < MOST_LEVELS:
            links.append(stored(compare(_in_blocks(members, node_sets, node_load))))
            members = stored(_with_main_group(members, links[-1]))
            is_group = 2 * F.col("n_main") >= F.col("n_sets")
            found.append(_rest_with_group(members.filter(is_group), node_sets, node_load))
            rest = members.filter(is_group & F.col("outside")).select("set_id", "n_shingles", F.xxhash64("node", F.lit("rest")).alias("node"))
            # the others branch on, into one child for each of several tokens
            tokens = sets.select("set_id", "tokens").dropDuplicates(["set_id"])
            child = F.xxhash64("node", "branch")
            token = F.get("tokens", F.pmod(child, F.lit(TOKENS)).cast("int"))
            branches = F.explode(F.array(*map(F.lit, range(CHILDREN)))).alias("branch")
            branched = members.filter(~is_group).join(tokens, "set_id").select("*", branches)
            members = stored(branched.select("set_id", "n_shingles", F.xxhash64(child, token).alias("node")).union(rest))
        else:  # sets that no token tells apart: blocks of the node, each with each
            blocks = _blocks(F.col("n_sets"), F.col("load"), node_sets, node_load)
            own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
            pairs = members.select("node", "set_id", own.alias("own"), _others(blocks))
            found.append(pairs.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "set_id"))
    return reduce(DataFrame.union, [compare(reduce(DataFrame.union, found)), *links])


def linked_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first one that it is connected with by links; comparing all with all."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        shared[1] = shared[1, ::-1]
    else:
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        owner, values = np.repeat(np.arange(len(sets)), sizes)[order], values[order]
        new = np.concatenate([[True], values[1:] != values[:-1]])
        column = np.cumsum(new) - 1
        common = np.bincount(column)[column] > 1
        owner, column = owner[common], column[common]
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
        shared = np.zeros((len(sets), len(sets)), np.float32)
        width = 2048
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (low, low + width))
            has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), np.float32)
            has[owner[a:b], column[a:b] - low] = 1
            shared += has @ has.T
    linked = 1000 * shared >= round(1000 * similarity) * (sizes[:, None] + sizes[None] - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label, len(sets)).min(1)
        if (least == label).all():
            return label
        label = least


def _sets_of_nodes(shingle: int):
    """Each text's set for the nodes it is in; a text that isn't the one meant by its id is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values, first = shingle_sets(batch.column("text"), shingle)
            ids = _set_ids(values, first)
            rows = [i for i, x in enumerate(batch.column("set_id").to_pylist()) if x == ids[i] and first[i] < first[i + 1]]
            sets = pa.array([values[first[i] : first[i + 1]].tobytes() for i in rows], pa.binary())
            picked = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([picked.column("set_id"), picked.column("nodes"), sets], ["set_id", "nodes", "shingles"])

    return run


def _compare(similarity: float):
    """Links within each node; the rows come sorted by node."""

    def links(node: list[tuple]) -> list[tuple[int, int]]:
        ids = [x[1] for x in node]
        label = linked_sets([np.frombuffer(x[2], np.uint64) for x in node], similarity)
        return [(ids[i], ids[k]) for i, k in enumerate(label) if i != k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(n).to_pylist() for n in ("node", "set_id", "shingles"))))
        for _, node in groupby(rows, key=lambda row: row[0]):
            if len(members := list(node)) > 1 and (found := links(members)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return run


def _grouped(docs: DataFrame, shingle: int = 5, similarity: float = 0.8, trees: int = 16, node_sets: int = 4000, node_load: int = 1 << 22) -> DataFrame:
    """(doc_id, n_shingles, set_id, component_id, kept_set) by row; kept_set is the set that stands for the group."""
    docs = docs.select("doc_id", "text")
    described = stored(docs.mapInArrow(_describe(shingle, trees), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, tokens array<int>, nodes array<long>"))
    speaker = described.groupBy("set_id").agg(F.min("doc_id").alias("speaker"))

    def compare(nodes: DataFrame) -> DataFrame:
        wanted = speaker.join(nodes.groupBy("set_id").agg(F.collect_set("node").alias("nodes")), "set_id")
        texts = docs.join(wanted, docs.doc_id.eqNullSafe(wanted.speaker)).select("text", "set_id", "nodes")
        sets = texts.mapInArrow(_sets_of_nodes(shingle), "set_id long, nodes array<long>, shingles binary")
        members = sets.select(F.explode("nodes").alias("node"), "set_id", "shingles")
        return members.repartition("node").sortWithinPartitions("node").mapInArrow(_compare(similarity), "a long, b long")

    links = _links(described, compare, node_sets, node_load)
    roots = connected_components(links).withColumnRenamed("id", "set_id")
    rooted = speaker.filter("set_id is not null").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = rooted.groupBy("root").agg(F.min(F.struct(F.col("speaker").isNull().alias("unnamed"), "speaker", "set_id")).alias("least"))
    groups = rooted.join(least, "root").select("set_id", F.col("least.speaker").alias("component_id"), F.col("least.set_id").alias("kept_set"))
    found = described.join(groups, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "set_id", component.alias("component_id"), "kept_set")


def near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text, any others).

    component_id is the least doc_id of the group, kept says that it is the row's own. A text
    with fewer than `shingle` words is one run. One without words, or null, has n_shingles 0
    and is a group of its own. Rows with equal texts are in one group; rows that repeat a
    doc_id are judged by their texts. A null doc_id never names a group that has another."""
    found = _grouped(docs, **options).select("doc_id", "n_shingles", "component_id")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _with_set_ids(docs: DataFrame, shingle: int) -> DataFrame:
    """`docs` with the id of each text's set as _set; null for a text without words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        for batch in in_slices(batches):
            values, first = shingle_sets(batch.column("text"), shingle)
            yield batch, {"_set": pa.array(_set_ids(values, first), mask=np.diff(first) == 0)}

    return with_results(docs, "_set long", work)


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, **options) -> DataFrame:
    """One row of `docs` for each group of near-duplicates; options as above.

    Of rows that repeat the kept doc_id and its text, one stays. Rows without words are told
    apart by their doc_id alone."""
    found = stored(_grouped(docs, shingle=shingle, **options))
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("set_id").eqNullSafe(F.col("kept_set")))
    kept = kept.select(F.col("doc_id").alias("_kept"), F.col("set_id").alias("_kept_set")).distinct()
    same = docs.doc_id.eqNullSafe(kept["_kept"])
    if found.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs.join(kept, same, "left_semi")
    single = _with_set_ids(docs, shingle).dropDuplicates(["doc_id", "_set"])
    return single.join(kept, single.doc_id.eqNullSafe(kept["_kept"]) & single["_set"].eqNullSafe(kept["_kept_set"]), "left_semi").drop("_set")
