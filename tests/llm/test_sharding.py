import zlib
from collections import Counter, defaultdict

from ratinglab.llm.sharding import (first_map, load_map, place_records, rebalanced_map, save_map, shard_documents,
                                    slot_loads, slot_of)


def documents(spark, n=3000):
    rows = [(i, "x" * (i * 37 % 500), 0) for i in range(n)] + [(n, None, 0), (n + 1, "", 0), (n + 2, "é" * 900, 0), (5, "again", 0)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, shard int")


def test_sizes_checksums_balance_and_gapless_places(spark):
    rows, docs = documents(spark)
    got = shard_documents(docs, shards=7).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    places, loads = defaultdict(list), Counter()
    for r in got:
        places[r.shard].append(r.place)
        loads[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len(loads) == 7 and max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 7 + 1000
    assert shard_documents(docs.limit(0)).count() == 0


def test_rebalancing_moves_few_slots_and_versions_are_kept(spark, scratch):
    records = spark.range(20_000).selectExpr("id", "id % 91 + 1 as size").withColumn("virtual_slot", slot_of("id", 512))
    loads = slot_loads(records, "virtual_slot", "size", 512)
    first = first_map(loads, 4).checkpoint()
    grown = rebalanced_map(first, loads, 5).checkpoint()
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, grown))
    bytes_of = {r.virtual_slot: r.bytes for r in loads.collect()}
    held = Counter()
    for slot, shard in after.items():
        held[shard] += bytes_of[slot]
    assert set(before) == set(after) == set(range(512)) and set(after.values()) == set(range(5))
    assert max(held.values()) < 1.05 * sum(held.values()) / 5
    assert sum(before[s] != after[s] for s in before) < 0.3 * 512
    shrunk = rebalanced_map(grown, loads, 3)
    assert {r.shard for r in shrunk.collect()} == {0, 1, 2}
    save_map(first, f"{scratch}/maps")
    save_map(grown, f"{scratch}/maps")
    assert {r.virtual_slot: r.shard for r in load_map(spark, f"{scratch}/maps", 2).collect()} == after
    assert place_records(records, grown, ["id"]).count() == 20_000
