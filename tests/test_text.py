"""Text expressions against plain Python definitions of the same rules."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from pagewise.functions import text as tx
from pagewise.operators import paragraphs as pa

# Edge strings: Unicode spaces, zero-width space, separators, case oddities.
EDGE = ["  plain  ", " nbsp ", "　ideo　", "​zero​", "\x1csep\x1f",
        "ß", "ẞig", "ǅ title", "Ⅷ roman", "ª", "", "1234", "ABC", "ABC def", "Éclair",
        "\t\ntabs\r\n", " line ", "a b", "ⓐ", "Ⓐ", "\u0085x\u0085"]


def py_strip(s):
    return s.strip()


def py_first_caps(s):
    return 1 if s[:1].isupper() else 0


def py_all_caps(s):
    return 1 if s.isupper() else 0


def py_clean(t):
    t = re.sub(r"\s+", " ", t)
    t = re.sub(r"[^\x00-\x7F]+", " ", t)
    t = re.sub(r"\s+([.,!?;:])", r"\1", t)
    t = re.sub(r"([.,!?;:])\s*([a-zA-Z])", r"\1 \2", t)
    return t.strip()


def py_join(texts):
    out = texts[0]
    for x in texts[1:]:
        if out.endswith("-") and x[:1].islower():
            out = out[:-1] + x
        else:
            out = out + " " + x
    return out


def test_strip_and_case_flags(spark):
    df = spark.createDataFrame([(s,) for s in EDGE], "s string")
    rows = df.select("s", tx.strip_unicode("s").alias("st")).collect()
    for r in rows:
        assert r.st == py_strip(r.s), repr(r.s)
    stripped = [py_strip(s) for s in EDGE]
    df2 = spark.createDataFrame([(s,) for s in stripped], "s string")
    got = df2.select("s", tx.flag(tx.starts_upper("s")).alias("fc"),
                     tx.flag(tx.is_all_caps("s")).alias("ac")).collect()
    for r in got:
        assert r.fc == py_first_caps(r.s), repr(r.s)
        assert r.ac == py_all_caps(r.s), repr(r.s)


def test_repair_misdecoded(spark):
    bad = "â€¢ item â€“ dash"
    got = spark.createDataFrame([(bad,)], "s string").select(
        tx.repair_misdecoded("s").alias("r")).first().r
    assert got == "• item - dash"


def test_clean_paragraph_text_random(spark):
    rnd = random.Random(7)
    alphabet = list("abcXYZ .,!?;:-\t\n") + ["é", " ", "　", "e.g.x", "  "]
    cases = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(500)]
    cases += ["a • b , c", "e.g.x", "it's  ok ;no", "  x  "]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    for r in df.select("s", tx.clean_paragraph_text("s").alias("c")).collect():
        assert r.c == py_clean(r.s), repr(r.s)


@pytest.mark.parametrize("texts", [
    ["foo-", "bar"], ["foo-", "bar-", "baz"], ["foo-", "Baz"], ["-", "x"], ["a", "-", "b"],
    ["foo-", "été"], ["one"], ["x-", "-", "y"],
])
def test_hyphen_join(spark, texts):
    df = spark.createDataFrame([(texts,)], "t array<string>")
    got = df.select(pa._join_members(F.col("t")).alias("j")).first().j
    assert got == py_join(texts)
