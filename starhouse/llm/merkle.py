"""Merkle proofs for every row of a dataset, by a butterfly exchange of subtree roots.

Rows are the leaves of one tree per group, in order; the roots of the groups are the leaves of
the tree on top. A node is the hash of its two children (of one, where a level ends oddly).
Leaves lie in aligned blocks. In each round, subtrees that differ in one digit of their number
(to the base of the fanout) swap their roots, and each works out the nodes above by itself. So
after a logarithmic number of rounds every block knows its whole way up, and no pass leads back
down. A round moves one short row per block, and no task sees more than `fanout` of them at once.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.llm.frames import stored

PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
PATH_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
RESULTS = ("subroot", "root", "proof")


def row_digest(*values: Column) -> Column:
    """Hash of a row's values: each as its UTF-8 byte count, a colon and its text, or `-` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that `leaf` and the siblings of its proof lead to."""
    beside = lambda name, step: F.coalesce(step[name], F.lit(""))
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(beside("before", step), node, beside("after", step)), 256))


def proof_digest(proof: Column) -> Column:
    """Hash of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: F.array(step["before"], step["after"]))), ""), 256)


def levels_above(nodes: list[str], levels: int | None = None) -> list[list[str]]:
    """`nodes` and the levels above them: as many as given, or up to a single node."""
    found = [nodes]
    while len(found[-1]) > 1 if levels is None else len(found) <= levels:
        now = found[-1]
        found.append([sha256("".join(now[i : i + 2]).encode()).hexdigest() for i in range(0, len(now), 2)])
    return found


def _paths(levels: list[list[str]], more: list[dict]) -> pa.Array:
    """The siblings of every lowest node, level by level, followed by the steps in `more`."""
    count, pool, before, after = len(levels[0]), [], [], []
    place = np.arange(count)
    for level in levels[:-1]:
        odd = place % 2 == 1
        before.append(np.where(odd, len(pool) + place - 1, -1))
        after.append(np.where(~odd & (place + 1 < len(level)), len(pool) + place + 1, -1))
        pool += level
        place = place // 2
    for step in more:
        for side, name in ((before, "before"), (after, "after")):
            side.append(np.full(count, -1 if step[name] is None else len(pool)))
            pool += [step[name]] if step[name] is not None else []
    texts, columns = pa.array(pool, pa.string()), []
    for side in (before, after):
        at = np.stack(side, 1).ravel() if side else np.zeros(0, np.int64)
        columns.append(texts.take(pa.array(at, mask=at < 0)))
    offsets = pa.array(np.arange(count + 1) * len(before), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["before", "after"])).cast(PATH_ARROW)


def _meet(span: int, fanout: int):
    """One task's part of a round: subtrees of `span` nodes have sent their roots to one another."""
    schema = pa.schema([("tree", pa.int64()), ("members", pa.int64()), ("place", pa.int64()), ("node", pa.string()), ("path", PATH_ARROW)])

    def run(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("digit")
        subtrees = -(-sent["members"][0].as_py() // span)
        levels = levels_above(sent["node"].to_pylist(), None if subtrees <= fanout else fanout.bit_length() - 1)
        own = _paths(levels, []).to_pylist()
        rows = enumerate(sent.select(["tree", "members", "place", "path"]).to_pylist())
        return pa.Table.from_pylist([r | {"node": levels[-1][0], "path": r["path"] + own[i]} for i, r in rows if r["place"] is not None], schema)

    return run


def exchange_roots(nodes: DataFrame, fanout: int = 16) -> DataFrame:
    """(tree, place, node, path) for the lowest nodes (tree, members, place, node) of each tree.

    `place` runs from 0 to `members` - 1 and `fanout` is a power of 2; the result's node is the
    root of the tree, and path has the siblings from the given node up to it."""
    known = nodes.select("tree", "members", "place", "node", F.array().cast(PATH).alias("path"))
    most, span = nodes.agg(F.max("members")).first()[0] or 0, 1
    schema = T.StructType([known.schema[n] for n in ("tree", "members", "place", "node", "path")])
    while span < most:
        # A shorter last subtree has too few members to meet every partner; they stand in for the missing ones.
        last = F.expr(f"(members - 1) div {span}")
        subtree, low = F.expr(f"place div {span}"), F.col("place") % span
        lows = F.when(subtree == last, F.sequence(low, F.lit(span - 1).cast("long"), F.col("members") - last * span)).otherwise(F.array(low))
        sent = known.filter(F.col("members") > span).withColumn("own", low).withColumn("subtree", subtree).withColumn("low", F.explode(lows))
        receives = F.col("low") == F.col("own")
        sent = sent.select(
            "tree", "members", F.expr(f"subtree div {fanout}").alias("high"), "low", (F.col("subtree") % fanout).alias("digit"), "node",
            F.when(receives, F.col("place")).alias("place"), F.when(receives, F.col("path")).alias("path"),
        )
        known = sent.groupBy("tree", "high", "low").applyInArrow(_meet(span, fanout), schema).union(known.filter(F.col("members") <= span))
        span *= fanout
    return known.drop("members")


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 in the order of some columns, nulls first, without a single task that sees all of them."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    held = stored(ranged.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    parts = held.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    return held.join(F.broadcast(parts), "part").withColumn(name, number).drop("at", "part", "before")


def add_proofs(rows: DataFrame, group: str, order: str, leaf: str, fanout: int = 16, block: int = 4096) -> DataFrame:
    """Add subroot (of the row's group), root (of all) and proof to `rows`.

    `leaf` has each row's digest; :func:`fold_proof` leads from it to the root. Leaves ascend by
    `order` within their group and groups by name, nulls first each; rows alike in both ascend by
    digest. So the roots don't depend on how the input is spread, and repeated rows are leaves of
    their own. A null digest counts as an empty text. An empty table stays empty; columns
    named like a result are replaced. `fanout` and `block`, the leaves of a block, are powers of 2."""
    bits = block.bit_length() - 1
    kept = [c for c in rows.columns if c.lower() not in RESULTS]
    keyed = rows.select(
        F.struct("*").alias("row"), F.col(group).alias("grp"), F.col(order).alias("ord"), F.coalesce(F.col(leaf), F.lit("")).alias("node"),
        F.monotonically_increasing_id().alias("tie"),  # spreads copies of one row
    )
    leaves = _numbered(keyed, ["grp", "ord", "node", "tie"], "number")
    groups = leaves.groupBy("grp").agg(F.min("number").alias("start"), F.count(F.lit(1)).alias("leaves"))
    groups = stored(_numbered(groups, ["start"], "tree").withColumnRenamed("grp", "of"))
    leaves = leaves.join(groups, F.col("grp").eqNullSafe(F.col("of"))).select(
        "row", "node", "number", "tree", (F.shiftright(F.col("leaves") - 1, bits) + 1).alias("members"), F.shiftright(F.col("number") - F.col("start"), bits).alias("place")
    )

    def levels_of(block: pa.Table) -> list[list[str]]:
        return levels_above(block["node"].to_pylist(), None if block["members"][0].as_py() == 1 else bits)

    def top(block: pa.Table) -> pa.Table:
        return block.slice(0, 1).select(["tree", "members", "place"]).append_column("node", pa.array([levels_of(block.sort_by("number"))[-1][0]]))

    tops = leaves.drop("row").groupBy("tree", "place").applyInArrow(top, "tree long, members long, place long, node string")
    known = stored(exchange_roots(tops, fanout))
    subroots = known.filter("place = 0").select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("members"), F.col("tree").alias("place"), "node")
    above = exchange_roots(subroots, fanout).select(F.col("place").alias("tree"), F.col("node").alias("root"), F.col("path").alias("rest"))
    known = known.join(above, "tree").select("tree", "place", F.col("node").alias("subroot"), "root", F.concat("path", "rest").alias("path"))

    def prove(block: pa.Table, upper: pa.Table) -> pa.Table:
        block, upper = block.sort_by("number"), upper.to_pylist()[0]
        same = lambda name: pa.array([upper[name]] * block.num_rows, pa.string())
        proof = _paths(levels_of(block), upper["path"])
        return pa.table([block["row"], same("subroot"), same("root"), proof], ["row", *RESULTS])

    schema = T.StructType([leaves.schema["row"], T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", PATH)])
    proven = leaves.groupBy("tree", "place").cogroup(known.groupBy("tree", "place")).applyInArrow(prove, schema)
    return proven.select(*[F.col("row")[c].alias(c) for c in kept], *RESULTS)
