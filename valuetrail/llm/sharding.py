"""Levelling the shards of a document table by minimum-cost flow.

A sharded table keeps the documents of each shard in folders of its own; a
release names the folders that count.  When shards have grown apart, or more
or fewer are wanted, a minimum-cost flow from the old shard sizes to the new
capacities finds the transfers that move the fewest bytes.  Transfers are made
in whole blocks, small fixed groups of documents, so the plan has the same size
for any table.  Only shards that give blocks away are written again; the others
keep their files and at most get new ones beside them.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valuetrail.sources.releases import publish_release, release_members

SHARDS, BLOCKS = 16, 1024  # blocks are per shard
SCHEMA = "schema"


def cheapest_transfers(sizes: np.ndarray, capacities: np.ndarray, cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to move from each old shard (row) to each new one (column) at the least total cost.

    ``cost`` is per byte; by default staying is free and any move costs 1.
    Flow goes along successive cheapest paths of the residual network.
    """
    left, room = np.array(sizes, dtype=np.int64), np.array(capacities, dtype=np.int64)
    if left.sum() > room.sum():
        raise ValueError(f"{left.sum()} bytes do not fit capacities of {room.sum()}")
    if cost is None:
        cost = 1.0 - np.eye(len(left), len(room))
    flow = np.zeros(cost.shape, dtype=np.int64)
    while left.any():
        # Distances from old shards with bytes left; a path may take back earlier flow.
        far, came = np.where(left > 0, 0.0, np.inf), np.full(len(left), -1)
        near, via = np.full(len(room), np.inf), np.full(len(room), -1)
        while True:
            reach = far[:, None] + cost
            closer = reach.min(axis=0) < near - 1e-9
            if not closer.any():
                break
            near[closer], via[closer] = reach.min(axis=0)[closer], reach.argmin(axis=0)[closer]
            back = np.where(flow > 0, near - cost, np.inf)
            closer = back.min(axis=1) < far - 1e-9
            far[closer], came[closer] = back.min(axis=1)[closer], back.argmin(axis=1)[closer]
        end = new = int(np.where(room > 0, near, np.inf).argmin())
        forward, backward = [], []
        while True:
            old = int(via[new])
            forward.append((old, new))
            if came[old] < 0:
                break
            new = int(came[old])
            backward.append((old, new))
        amount = min([left[old], room[end], *(flow[edge] for edge in backward)])
        for edge in forward:
            flow[edge] += amount
        for edge in backward:
            flow[edge] -= amount
        left[old] -= amount
        room[end] -= amount
    return flow


def place_blocks(homes: np.ndarray, sizes: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """The new shard of each block, given its old shard and its bytes.

    Each transfer is filled with the largest blocks that still fit.  What
    whole blocks leave over is evened out between the fullest and the emptiest shard.
    """
    old = np.bincount(homes, weights=sizes, minlength=1).astype(np.int64)
    flow = cheapest_transfers(old, capacities)
    by_size = np.argsort(-sizes, kind="stable")
    placed = np.full(len(sizes), -1)
    for source, target in zip(*np.nonzero(flow)):
        need = flow[source, target] if source != target else 0
        for block in by_size[(homes[by_size] == source) & (placed[by_size] < 0)] if need else ():
            if sizes[block] <= need:
                placed[block], need = target, need - sizes[block]
    stays = (placed < 0) & (homes < len(capacities))
    placed[stays] = homes[stays]
    load = np.bincount(placed[placed >= 0], weights=sizes[placed >= 0], minlength=len(capacities)) - capacities
    for block in by_size[placed[by_size] < 0]:  # what is left of shards that are given up
        placed[block] = load.argmin()
        load[placed[block]] += sizes[block]
    for _ in range(len(sizes)):
        full, empty = load.argmax(), load.argmin()
        gap = load[full] - load[empty]
        fits = np.flatnonzero((placed == full) & (sizes > 0) & (sizes < gap))
        if not fits.size:
            break
        block = fits[np.abs(sizes[fits] - gap / 2).argmin()]
        placed[block] = empty
        load[full] -= sizes[block]
        load[empty] += sizes[block]
    return placed


def text_bytes() -> Column:
    """Bytes that a document counts for: its text in UTF-8 and one for the end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _write(rows: DataFrame, root: str) -> str:
    """Write rows to a new folder with a part for each shard; returns the folder's name.

    Each task writes one file per shard, so very large tables want large splits.
    """
    folder = f"run={uuid.uuid4().hex}"
    rows.write.partitionBy("shard").parquet(f"{root}/{folder}")
    return folder


def create_shards(docs: DataFrame, root: str, shards: int = SHARDS, blocks: int = BLOCKS) -> None:
    """Store ``docs`` under ``root`` as a sharded table, dealt by a hash of id and text.

    NULL texts count as empty; extra columns stay, whatever their names.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    rows = docs.select(
        F.struct("*").alias("row"),
        text_bytes().alias("size"),
        checksum.alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", checksum), F.lit(shards * blocks)).cast("int").alias("block"),
    ).withColumn("shard", F.col("block") % shards)
    folder = _write(rows, root)
    filled = docs.sparkSession.read.schema(rows.schema).parquet(f"{root}/{folder}").select("shard").distinct().collect()
    members = {str(i): [folder] if (i,) in filled else [] for i in range(shards)}
    publish_release(docs.sparkSession, root, {SCHEMA: [rows.schema.json()]} | members)


def read_shards(spark: SparkSession, root: str) -> DataFrame:
    """The table as last published: ``row`` (the document), ``size``, ``text_crc32``, ``block`` and ``shard``."""
    members = release_members(spark, root)
    schema = StructType.fromJson(json.loads(members.pop(SCHEMA)[0]))
    paths = [f"{root}/{folder}/shard={shard}" for shard, folders in members.items() for folder in folders]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def level_shards(spark: SparkSession, root: str, capacities: list[int] | None = None) -> list[int]:
    """Move blocks so that shard sizes follow ``capacities`` (bytes; default: as many shards as now, all equal).

    Publishes the new state and returns the shards that were written again.
    """
    table = read_shards(spark, root)
    # One row per block, and their number is fixed when the table is made.
    blocks = table.groupBy("block", "shard").agg(F.sum("size").alias("size")).orderBy("block").collect()
    homes, sizes = (np.array([b[name] for b in blocks], dtype=np.int64) for name in ("shard", "size"))
    members = release_members(spark, root)
    schema = members.pop(SCHEMA)
    if capacities is None:
        capacities = [-(-int(sizes.sum()) // len(members))] * len(members)
    placed = place_blocks(homes, sizes, np.array(capacities, dtype=np.int64))
    givers = sorted({int(home) for home in homes[placed != homes]})
    kept = {str(i): [] if i in givers else members.get(str(i), []) for i in range(len(capacities))}
    if givers:
        plan = [(b["block"], int(shard)) for b, shard in zip(blocks, placed) if b["shard"] in givers]
        targets = F.broadcast(spark.createDataFrame(plan, "block int, target int"))
        moved = table.where(F.col("shard").isin(givers)).join(targets, "block").withColumn("shard", F.col("target"))
        folder = _write(moved.select(*table.columns), root)
        for shard in {target for _, target in plan}:
            kept[str(shard)].append(folder)
    publish_release(spark, root, {SCHEMA: schema} | kept)
    return givers


def number_slots(table: DataFrame) -> DataFrame:
    """Add ``slot``, the place of each row in its shard, gapless from 0.

    Blocks follow each other; within a block rows stand by id, checksum and size.
    """
    counts = table.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "block").orderBy("row.doc_id", "text_crc32", "size")
    # A fixed number of blocks, so the table of their first slots fits every executor.
    numbered = table.withColumn("inside", F.row_number().over(inside)).join(F.broadcast(first), ["shard", "block"])
    return numbered.select(*table.columns, (F.col("first") + F.col("inside") - 1).alias("slot"))
