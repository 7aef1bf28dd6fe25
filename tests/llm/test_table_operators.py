"""Archives, mixing, shards and nearest vectors on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from pagewise.llm import mixing, neighbours, shards, warc
from pagewise.llm.components import smallest_reachable


def test_archives_round_trip(spark, monkeypatch):
    html = ["<p>é</p>" * 50_000, "", None, "a\r\n\r\nWARC/1.1\r\n", "same", "same", "x" * 300_000]
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://h/{k} \n", h, "x") for k, h in enumerate(html)],
                                  "page_id long, url string, html string, shared string")
    rows = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    assert len(rows) == len(html) and all(r.intact for r in rows.values())
    for k, h in enumerate(html):
        assert rows[k].payload_bytes == len((h or "").encode())
        assert rows[k].payload is None or bytes(rows[k].payload) == (h or "").encode()
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {1: 2, 4: 5}


def test_repeated_rows_keep_records_of_their_own(spark):
    long, other = "x" * 300_000, "y" * 300_000
    html = [(1, long), (2, long), (2, long), (2, other), (3, "short"), (3, "short"), (None, other), (None, long)]
    pages = spark.createDataFrame([(k, "http://h/", h) for k, h in html], "page_id long, url string, html string")
    rows = warc.archived_pages(pages).collect()
    assert all(r.intact for r in rows)
    found = Counter((r.page_id, r.payload_digest, r.payload_bytes) for r in rows)
    assert found == Counter((k, warc.payload_digest(h.encode()), len(h)) for k, h in html)
    assert all(warc.payload_digest(r.payload) == r.payload_digest for r in rows if r.record_type == "response")
    assert Counter(r.refers_to for r in rows if r.page_id == 1) == {2: 1}


def test_chunks_with_extensions():
    assert warc.join_chunks(b"4;name=x\r\nab\r\n\r\n1\r\nc\r\n0\r\n\r\n") == b"ab\r\nc"


def test_mix_meets_weights_and_loses_no_document(spark):
    sizes = {"big": 600, "mid": 200, None: 50}
    rows = [(f"{s}", s, k) for s, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), s, "x") for i, (_, s, _) in enumerate(rows)],
                                 "doc_id long, text string, source string, epoch string")
    mix = mixing.Mix(docs, max_epochs=3.0, block_tokens=500)
    plan = mix.plan().collect()
    assert {r.doc_id for r in plan} == set(range(len(rows)))
    tokens, weights = Counter(), {r.source: r.weight for r in plan}
    blocks = defaultdict(Counter)
    for r in plan:
        tokens[r.source] += r.tokens
        blocks[r.block][r.source] += r.tokens
    for source, weight in weights.items():
        assert tokens[source] / sum(tokens.values()) == pytest.approx(weight, abs=0.01)
    assert all(b["big"] / sum(b.values()) == pytest.approx(weights["big"], abs=0.1) for b in blocks.values())
    times = Counter(r.doc_id for r in plan)
    assert max(times.values()) == 3
    assert Counter(r.doc_id for r in mix.mixed(docs).collect()) == times
    assert mixing.Mix(docs.limit(0)).mixed(docs.limit(0)).count() == 0


def test_exponent_meets_the_entropy_target(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    a = mixing.find_exponent(sources, max_epochs=math.inf, target_entropy=0.8)
    powers = [(t / 1000) ** a for t in (900, 90, 10)]
    shares = [p / sum(powers) for p in powers]
    assert -sum(p * math.log(p) for p in shares) == pytest.approx(0.8, abs=1e-4)


def test_shards_are_even_and_keep_groups(spark):
    rows = [(k, f"g{k // 3}", 10 + k % 50) for k in range(3000)] + [(9000 + k, "hot", 60) for k in range(900)]
    rows += [(10_000 + k, None, 5) for k in range(4)]
    found = shards.assign_shards(spark.createDataFrame(rows, "id long, group string, size long"), 5).collect()
    sizes, groups, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in found:
        sizes[r.shard] += r["size"]
        groups[r.group].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(g) == 1 for g in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    hot = next(iter(groups["hot"]))
    others = [n for s, n in sizes.items() if s != hot]
    assert len(others) == 4 and max(others) < 1.02 * min(others)


def test_shards_keep_the_columns_of_the_caller(spark):
    names = ["lot", "range", "row", "place", "first", "of_group", "slot"]
    rows = spark.range(20).selectExpr("id", "id % 7 as group", "id as size", *[f"'{n}' as {n}" for n in names])
    found = shards.assign_shards(rows, 3)
    assert set(found.columns) == {"id", "group", "size", "shard", *names}
    assert {tuple(r) for r in found.select("id", *names[:-1]).collect()} == {(k, *names[:-1]) for k in range(20)}
    assert shards.assign_shards(rows.limit(0), 3).count() == 0


def one_by_one(items: list[int], capacity: int) -> list[list[int]]:
    """Best-fit-decreasing without counting equal items together."""
    filled = []
    for item in sorted(items, reverse=True):
        fitting = [f for f in filled if sum(f) + item <= capacity and sum(f) < capacity]
        if fitting:
            max(fitting, key=sum).append(item)
        else:
            filled.append([item])
    return filled


def test_best_fit_equals_a_packing_one_by_one():
    chance = random.Random(4)
    for _ in range(300):
        items = [chance.randint(1, 12) for _ in range(chance.randint(0, 40))]
        capacity = chance.randint(8, 30)
        shared, places = defaultdict(list), defaultdict(set)
        for size, first, count, shard in shards.best_fit_decreasing(Counter(items), capacity):
            shared[shard] += [size] * count
            places[size] |= set(range(first, first + count))
        assert sorted(map(sorted, shared.values())) == sorted(map(sorted, one_by_one(items, capacity)))
        assert {s: len(p) for s, p in places.items()} == Counter(items)


@pytest.mark.parametrize("scale", [1, 10 ** 8])
def test_nearest_vectors_equal_brute_force(spark, scale):
    vectors = {k: [(k * 7 % 13 - 6) * scale, (k * 5 % 11 - 5) * scale, 1] for k in range(60)}
    vectors[60] = [scale]  # missing components count as zero
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    found = {(r.query_id, r.rank, r.vec_id, r.score)
             for r in neighbours.top_products(rows, rows.vec_id % 10 == 0, 5).collect()}
    expected = set()
    for q in range(0, 61, 10):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v)), k) for k, v in vectors.items() if k != q)
        expected |= {(q, n, k, -s) for n, (s, k) in enumerate(best[:5], 1)}
    assert found == expected
    assert neighbours.top_products(rows.limit(0), rows.vec_id == 0, 5).count() == 0


def test_long_chains_of_links(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 50), (100, 100)], "a long, b long")
    found = {r.node: r.component for r in smallest_reachable(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 50: 50, 100: 50}
