"""Two-level page scans equal a brute-force scan over the whole document."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pagewise.operators import ordered


def test_sum_and_last_before_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for doc in range(6):
        pages = sorted(rnd.sample(range(1, 60), rnd.randint(1, 25)))
        for p in pages:
            v = rnd.choice([None, rnd.randint(0, 9)])
            rows.append((doc, p, rnd.randint(0, 5), v))
    df = spark.createDataFrame(rows, "doc_id long, page_number int, n long, v int")
    out = ordered.sum_before(df, ["doc_id"], "page_number", "n", "before", bucket_size=4)
    out = ordered.last_before(out, ["doc_id"], "page_number", "v", "prev", bucket_size=4)
    got = {(r.doc_id, r.page_number): (r.before, r.prev) for r in out.collect()}
    for doc in {r[0] for r in rows}:
        mine = sorted([r for r in rows if r[0] == doc], key=lambda r: r[1])
        total, last = 0, None
        for _, p, n, v in mine:
            assert got[(doc, p)] == (total, last), (doc, p)
            total += n
            if v is not None:
                last = v


def test_struct_values_carry_nulls_inside(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, 5.0), (1, 3, None)], "doc_id long, page_number int, y double")
    df = df.withColumn("s", F.struct("y"))
    out = ordered.last_before(df, ["doc_id"], "page_number", "s", "prev", bucket_size=2)
    got = {r.page_number: (r.prev.y if r.prev else "none") for r in out.collect()}
    assert got == {1: "none", 2: None, 3: 5.0}
