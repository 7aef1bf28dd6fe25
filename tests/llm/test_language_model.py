"""The character model against plain Python, in several scripts."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from pagewise.llm import quality

TRUSTED = ["the cat sat on the mat. the cat ate.", "Кошка сидит на окне, кошка спит.", "她看见猫。猫看见她。", "", "aaaa"]
OTHERS = ["the dog sat on Кошка", "123 猫 zebra", "x"]


def model(texts: list[str]) -> Counter:
    padded = ["\n" * 3 + text for text in texts]
    return Counter(t[k:k + 4] for t in padded for k in range(len(t) - 3))


def probability(gram: str, counts: dict[int, Counter], characters: int) -> float:
    if not gram:
        return 1 / characters
    lower = probability(gram[1:], counts, characters)
    table = counts[len(gram)]
    n = [max(1, sum(c == k for c in table.values())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    discounts = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), most) for k, most in ((1, 0.95), (2, 1.9), (3, 2.85))]
    taken = lambda c: discounts[min(c, 3) - 1]
    after = [c for g, c in table.items() if g[:-1] == gram[:-1]]
    if not after:
        return lower
    seen = table.get(gram, 0)
    return ((seen - taken(seen) if seen else 0) + sum(map(taken, after)) * lower) / sum(after)


def test_probabilities_and_perplexities_equal_plain_python(spark):
    rows = [(k, text, k < len(TRUSTED)) for k, text in enumerate(TRUSTED + OTHERS)]
    docs = spark.createDataFrame(rows, "id long, text string, trusted boolean").repartition(3)
    counts = {4: model(TRUSTED)}
    for k in (3, 2, 1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    characters = len({gram[-1] for gram in model(TRUSTED + OTHERS)})
    found = {r.id: r for r in quality.score(docs).collect()}
    assert found.keys() == {k for k, text, _ in rows if text}
    for k, text, _ in rows:
        if text:
            logs = [n * math.log(probability(gram, counts, characters)) for gram, n in model([text]).items()]
            assert found[k].n_characters == len(text)
            assert math.isclose(math.log(found[k].perplexity), -sum(logs) / len(text), abs_tol=1e-4)


def test_more_shards_and_copies_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(k, text * 3, k % 2 == 0) for k, text in enumerate(TRUSTED + OTHERS)],
                                 "id long, text string, trusted boolean").repartition(4)
    before = {tuple(r) for r in quality.score(docs).collect()}
    monkeypatch.setattr(quality, "SHARD_NGRAMS", 11)
    monkeypatch.setattr(quality, "PART_CHARACTERS", 7)
    monkeypatch.setattr(quality, "PACKED", 20)
    monkeypatch.setattr(quality, "BLOCK", 16)
    assert {tuple(r) for r in quality.score(docs).collect()} == before


def test_all_trusted_documents_train_the_model(spark, monkeypatch):
    trained = []

    def score(texts):
        trained.append(texts.where("trusted").count())
        return texts.select("id", F.lit(1).alias("n_characters"), F.lit(1.0).alias("perplexity"))

    monkeypatch.setattr(quality, "score", score)
    docs = spark.range(250_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    quality.QualityModel(docs, labels)
    assert trained == [225_000]
