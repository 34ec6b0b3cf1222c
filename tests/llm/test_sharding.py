"""Sharded tables: cheapest transfers, equal sizes, untouched shards and whole contents."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuetrail.llm import sharding
from valuetrail.llm.queries import shard_documents
from valuetrail.sources.releases import release_members
from helpers import data_dir


def test_transfers_are_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(60):
        sizes = rng.integers(0, 4, 3)
        capacities = rng.integers(0, 4, 3)
        if sizes.sum() > capacities.sum():
            continue
        cost = rng.integers(0, 5, (3, 3)).astype(float)
        flow = sharding.cheapest_transfers(sizes, capacities, cost)
        assert (flow >= 0).all() and (flow.sum(axis=1) == sizes).all() and (flow.sum(axis=0) <= capacities).all()
        units = [i for i, n in enumerate(sizes) for _ in range(n)]
        best = min(
            sum(cost[i, j] for i, j in zip(units, ends))
            for ends in itertools.product(range(3), repeat=len(units))
            if all(ends.count(j) <= capacities[j] for j in range(3))
        )
        assert (flow * cost).sum() == best


def test_what_does_not_fit_is_refused():
    with pytest.raises(ValueError, match="do not fit"):
        sharding.cheapest_transfers(np.array([5]), np.array([2, 2]))


def _docs(spark, texts):
    rows = [(None if i % 3 == 0 else i // 2, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")


def _contents(table):
    return Counter(tuple(r.row) for r in table.select("row").collect())


def test_levelled_table_keeps_its_rows_and_clashing_columns(spark, out_dir):
    rng = random.Random(1)
    docs = _docs(spark, [None, "", "é" * 40_000, *("w " * rng.randint(0, 400) for _ in range(900))] + ["same"] * 300)
    sharding.create_shards(docs, out_dir, shards=5, blocks=200)
    sharding.level_shards(spark, out_dir)
    table = sharding.number_slots(sharding.read_shards(spark, out_dir))
    assert _contents(table) == Counter(map(tuple, docs.collect()))
    rows = table.collect()
    assert all(r.size == len((r.row.text or "").encode()) + 1 for r in rows)
    assert all(r.text_crc32 == zlib.crc32((r.row.text or "").encode()) for r in rows)
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    assert max(loads.values()) - min(loads.values()) < 50
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_only_shards_that_give_are_written_again(spark, out_dir):
    docs = _docs(spark, [f"text {i} " * 20 for i in range(600)])
    sharding.create_shards(docs, out_dir, shards=4, blocks=50)
    before = release_members(spark, out_dir)
    sizes = {r.shard: r.n for r in sharding.read_shards(spark, out_dir).groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    # Shard 0 has to give half of its bytes to a new shard; the others may stay.
    capacities = [sizes[0] // 2, sizes[1], sizes[2], sizes[3], sizes[0]]
    assert 0 in (givers := sharding.level_shards(spark, out_dir, capacities))
    after = release_members(spark, out_dir)
    assert all(after[str(i)][:1] == before[str(i)] for i in range(4) if i not in givers)
    # Two shards are given up.
    assert set(sharding.level_shards(spark, out_dir, [10**6] * 3)) >= {3, 4}
    table = sharding.read_shards(spark, out_dir)
    assert {r.shard for r in table.select("shard").distinct().collect()} == {0, 1, 2}
    assert _contents(table) == Counter(map(tuple, docs.collect()))


def test_empty_table(spark, out_dir):
    sharding.create_shards(_docs(spark, ["a"]).limit(0), out_dir)
    assert sharding.level_shards(spark, out_dir) == []
    assert sharding.number_slots(sharding.read_shards(spark, out_dir)).count() == 0


def test_documents_fill_sixteen_shards_evenly(spark):
    found = shard_documents(spark, data_dir("sf0.01"))
    loads = [r.n for r in found.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(loads) == 16 and max(loads) < 1.01 * min(loads)
