import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash


def components(prints: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest key reachable over links, by brute force."""
    found = {}
    for key in sorted(prints):
        if key not in found:
            found[key], front = key, [key]
            while front:
                at = front.pop()
                for other in prints:
                    if other not in found and (prints[at] ^ prints[other]).bit_count() <= bits:
                        found[other] = key
                        front.append(other)
    return found


def test_fingerprint_counts_bits_over_half():
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in (b"a b", b"b c", b"c a")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint("A b\tc \n a", 2) & (1 << 64) - 1 == want
    assert simhash.fingerprint("one", 4) & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_trees_and_slices_find_every_close_pair(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    monkeypatch.setattr(simhash, "SLICE_ROWS", 20)
    random = np.random.default_rng(5)
    base = random.integers(0, 1 << 63, 150, dtype=np.uint64)
    flips = [int(x) ^ sum(1 << int(b) for b in random.choice(64, n, replace=False)) for x in base for n in (3, 4, 5)]
    values = sorted({*map(int, base), *flips})
    rows = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    leaves = simhash.sliced(simhash.tree_leaves(rows, 4 // simhash.PARTS))
    met = set()
    for group in leaves.groupBy("part", "leaf", "low", "high").agg(F.collect_list("fingerprint")).collect():
        own = [x & (1 << 64) - 1 for x in group[4]]
        met |= {(a, b) for a in own for b in own if a < b and (a ^ b).bit_count() <= 4}
    assert met == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4}


def test_connected_follows_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in simhash.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = simhash.near_duplicates(odd, 4, 4).collect()
    assert len(rows) == odd.count()
    by_id = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in rows}
    prints = [(r["doc_id"], int(r["fingerprint"], 16)) for r in rows]
    groups = components(dict(enumerate(p for _, p in prints)), 4)
    for at, (key, value) in enumerate(prints):
        known = [prints[i][0] for i in groups if groups[i] == groups[at] and prints[i][0] is not None]
        assert by_id[key, f"{value:016x}"] == (min(known) if known else None)
    assert simhash.near_duplicates(empty, 4, 4).count() == 0
