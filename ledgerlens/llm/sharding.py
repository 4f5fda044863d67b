"""Moves documents between shards so that sizes fit new capacities and the fewest bytes move.

Documents of a shard form blocks by hash. The blocks' sizes are all that is
needed to plan: a minimum-cost flow from the old shards to the new capacities,
in which staying costs nothing, says how many bytes go where. Blocks then
follow the flow, and only shards that gain or lose a block are written anew.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.store import table
from ledgerlens.session import new_run_dir

BLOCKS = 1_024  # of each old shard


def cheapest_flow(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard: all bytes placed, within capacities, the fewest moved.

    Sends flow along shortest paths until all is placed. A path may take back
    what earlier ones sent, which is why the sum of moves ends up minimal.
    """
    if sum(sizes.values()) > sum(capacities.values()):
        raise ValueError("the new shards hold less than the documents need")
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = dict(sizes), dict(capacities)
    while any(left.values()):
        # Bellman-Ford over old and new shards, from all that have bytes left.
        cost = {("old", i): 0 for i, n in left.items() if n}
        back: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i in sizes:
                for j in capacities:
                    price, old, new = int(i != j), ("old", i), ("new", j)
                    for a, b, step in ((old, new, price), *([(new, old, -price)] if flow[i, j] else [])):
                        if a in cost and cost[a] + step < cost.get(b, 1 << 60):
                            cost[b], back[b], changed = cost[a] + step, a, True
        end = min((c, j) for (side, j), c in cost.items() if side == "new" and room[j])[1]
        path = [("new", end)]
        while path[-1] in back:
            path.append(back[path[-1]])
        steps = list(zip(path[1:], path))
        most = min(left[path[-1][1]], room[end], *(flow[b[1], a[1]] for a, b in steps if a[0] == "new"), 1 << 62)
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += most
            else:
                flow[b[1], a[1]] -= most
        left[path[-1][1]] -= most
        room[end] -= most
    return {k: n for k, n in flow.items() if n}


def even(total: int, shards: int) -> dict[int, int]:
    """Capacities that differ by one byte at most."""
    return {j: total * (j + 1) // shards - total * j // shards for j in range(shards)}


def place_blocks(blocks: list[tuple[int, int, int]], flow: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block, bytes): large blocks first, always where most is still due."""
    due: dict[int, dict[int, int]] = defaultdict(dict)
    for (i, j), n in flow.items():
        due[i][j] = n
    placed = {}
    for i, block, n in sorted(blocks, key=lambda b: (-b[2], b)):
        j = max(due[i], key=lambda j: (due[i][j], i == j, -j)) if due[i] else i
        placed[i, block] = j
        due[i][j] = due[i].get(j, 0) - n
    return placed


def reshard(docs: DataFrame, old_shard: Column, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Puts documents into `shards` shards of nearly equal size and writes those that changed.

    Returns the documents as read back from the shards, with `size`, `shard`
    and what `with_slots` needs to number them. The size is the
    text's UTF-8 bytes plus 1, so a null text has 1. Rows may repeat; each has
    a place of its own. A null id or old shard is a value like any other, the
    latter shard 0. An empty table writes nothing and gives an empty result.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"), F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old_shard")
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.lit(BLOCKS)).cast("int"))
    sums = sized.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()  # BLOCKS for each old shard
    held: dict[int, int] = defaultdict(int)
    for r in sums:
        held[r["old_shard"]] += r["bytes"]
    placed = place_blocks([(r["old_shard"], r["block"], r["bytes"]) for r in sums], cheapest_flow(held, even(sum(held.values()), shards)))
    changed = {s for (i, _), j in placed.items() if i != j for s in (i, j)}
    first, plan = defaultdict(int), []
    for r in sorted(sums, key=lambda r: (r["old_shard"], r["block"])):
        shard = placed[r["old_shard"], r["block"]]
        plan.append((r["old_shard"], r["block"], shard, first[shard]))
        first[shard] += r["rows"]
    moves = docs.sparkSession.createDataFrame(plan, "old_shard int, block int, shard int, first long")
    moved = sized.join(F.broadcast(moves), ["old_shard", "block"])
    rewritten = F.col("shard").isin(sorted(changed))
    path = new_run_dir(docs.sparkSession, "shards")
    moved.where(rewritten).write.partitionBy("shard").parquet(path)
    columns = ["doc_id", "text", "size", "old_shard", "block", "shard", "first"]
    schema = moved.select(columns).schema
    stored = docs.sparkSession.read.schema(schema).parquet(path).select(columns)
    return stored if changed >= set(first) else stored.unionByName(moved.where(~rewritten).select(columns))


def with_slots(stored: DataFrame) -> DataFrame:
    """Adds `slot`: a block's first place in its shard, plus the row's place in the block."""
    order = Window.partitionBy("old_shard", "block").orderBy("doc_id", "size")
    return stored.withColumn("slot", F.col("first") + F.row_number().over(order) - 1)


def shard_documents(spark, data_dir: str) -> DataFrame:
    """Moves `documents` from six shards that kept sources together to eight of even size."""
    docs = table(spark, data_dir, "documents")
    stored = reshard(docs, F.crc32(F.coalesce("source", F.lit(""))) % 6, 8)
    slim = stored.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "old_shard", "block", "shard", "first")
    return with_slots(slim).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
