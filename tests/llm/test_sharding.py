"""Slots and shards of records."""

import zlib
from collections import Counter, defaultdict

from aerolake.llm import sharding
from tests.llm.conftest import ODD_TEXTS


def test_every_record_has_a_place_and_shards_hold_near_equal_bytes(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = sharding.shard_documents(docs, str(tmp_path / "map"), shards=4).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
    held, slots = Counter(), defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(held.values()) - min(held.values()) <= max(r.size for r in rows)


def test_odd_rows_are_placed(odd_docs, repeated_ids, no_docs, tmp_path):
    for i, docs in enumerate((odd_docs, repeated_ids, no_docs)):
        rows = sharding.shard_documents(docs, str(tmp_path / f"map{i}")).collect()
        assert len(rows) == docs.count()
        assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert len(ODD_TEXTS) == odd_docs.count()


def test_rebalancing_moves_few_slots_and_keeps_older_maps(spark, tmp_path):
    sizes = {slot: 1 + slot * 7919 % 100 for slot in range(1000)}
    first = sharding.assign_slots(sizes, 10, 1000)
    grown = sharding.rebalance(first, sizes, 11)
    held = Counter()
    for slot, shard in grown.items():
        held[shard] += sizes[slot]
    assert grown.keys() == first.keys() and max(held.values()) - min(held.values()) <= 200
    moved = sum(sizes[s] for s in first if first[s] != grown[s])
    assert moved <= 1.1 * sum(sizes.values()) / 11
    shrunk = sharding.rebalance(grown, sizes, 10)
    assert set(shrunk.values()) == set(range(10))
    assert all(shrunk[s] == grown[s] for s in grown if grown[s] < 10)
    path = str(tmp_path / "map")
    sharding.store_map(spark, path, 1, first, sizes)
    sharding.store_map(spark, path, 2, grown, sizes)
    for version, expected in ((1, first), (2, grown)):
        assert {r.slot: r.shard for r in sharding.load_map(spark, path, version).collect()} == expected
