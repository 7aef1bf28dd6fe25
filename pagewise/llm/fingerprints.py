"""MinHash fingerprints of texts, and near duplicates found by them.

A text is cut into shingles of five words.  Each of 128 universal hash
functions gives the smallest value that any shingle has; the share of equal
values in two texts estimates the Jaccard similarity of the two shingle sets.  A
fingerprint keeps the low byte of each value: 128 bytes, in which one value in
256 is equal by chance.  Words and shingles are hashed by numpy for a whole text
at once.

Near duplicates: the full values are cut into bands.  Texts that agree in a band
are candidates and are verified by the Jaccard similarity of their shingles.  Of
two texts with a similarity of 0.8, one pair in 20,000 agrees in no band.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.components import smallest_reachable
from pagewise.session import materialize

SHINGLE_WORDS = 5
HASHES = 128
BANDS, BAND_VALUES = 25, 5
SIMILARITY = 0.8
BLOCK = 1 << 20
EMPTY = 0xFFFFFFFF
#: Chance that two different values agree in their low byte.
BY_CHANCE = 1 / 256
#: Size of the filter that keeps texts without a candidate from being moved.
FILTER_BITS = 1 << 25
#: Texts in a block of one band; a task compares those of two blocks.
TEXTS_PER_BLOCK = 2048


class Hasher:
    """Turns texts into shingle hashes and fingerprints."""

    def __init__(self, shingle_words: int = SHINGLE_WORDS, hashes: int = HASHES):
        random = np.random.default_rng(20240229)
        self.factors = random.integers(1, 1 << 63, hashes, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        self.offsets = random.integers(0, 1 << 63, hashes, np.uint64)[:, None]
        self.places = random.integers(1, 1 << 62, shingle_words, np.uint64) * np.uint64(2) + np.uint64(1)
        self.is_space = np.zeros(256, bool)
        self.is_space[[32, *range(9, 14)]] = True
        self.base, self.inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
        self._powers(1 << 12)
        self.fingerprint = lru_cache(maxsize=4)(self._fingerprint)

    def _powers(self, size: int) -> None:
        """Powers of the base and of its inverse, modulo 2^64."""
        self.up, self.down = (np.multiply.accumulate(np.full(size, x, np.uint64))
                              for x in (self.base, self.inverse))

    def _words(self, data: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial in its bytes."""
        if len(data) > len(self.up):
            self._powers(2 * len(data))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], self.is_space[data], [True])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        words = (sums[ends] - sums[starts]) * self.down[starts]
        return (words ^ (words >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def shingles(self, text: str) -> np.ndarray:
        """A 32-bit hash of each shingle; a shorter text is one shingle."""
        data = np.frombuffer(text.encode(), np.uint8)
        words, at = [], 0
        while at < len(data):
            end = min(at + BLOCK, len(data))
            while end < len(data) and not self.is_space[data[end]]:
                end += 1
            words.append(self._words(data[at:end]))
            at = end
        words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        width = min(len(self.places), len(words))
        if not width:
            return words
        count = len(words) - width + 1
        sums = sum(words[k:k + count] * self.places[k] for k in range(width))
        return ((sums ^ (sums >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)

    def _fingerprint(self, text: str) -> np.ndarray:
        """The least value of each hash function, as 32-bit numbers."""
        shingles = self.shingles(text)
        least = np.full(len(self.factors), EMPTY << 32, np.uint64)
        for at in range(0, len(shingles), 512):
            values = shingles[at:at + 512] * self.factors
            values += self.offsets
            np.minimum(least, values.min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(">u4")


def band_keys(values: np.ndarray) -> np.ndarray:
    """A number for each band of a text's least values."""
    bands = values[:BANDS * BAND_VALUES].astype(np.uint64).reshape(BANDS, BAND_VALUES)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def fingerprint_batches(batches, columns: dict[str, str], banded: str | None = None):
    """Pandas batches with a fingerprint (bytes) in place of each text column.

    ``columns`` maps the name of a text column to that of its fingerprint.  With
    ``banded``, the name of one of the text columns, the batches also have its
    ``bands``.  A null text counts as empty.
    """
    hasher = Hasher()
    for batch in batches:
        values = {c: [] for c in columns}
        for texts in zip(*(batch[c] for c in columns)):
            for c, text in zip(columns, texts):
                values[c].append(hasher.fingerprint(text or ""))
        out = batch.drop(columns=list(columns))
        for c, name in columns.items():
            out[name] = [v.astype(np.uint8).tobytes() for v in values[c]]
        if banded:
            out["bands"] = [band_keys(v) for v in values[banded]]
        yield out


def add_fingerprints(rows: DataFrame, columns: dict[str, str], banded: str | None = None) -> DataFrame:
    """``rows`` with a fingerprint (bytes) for each text column, which it replaces.

    ``columns`` and ``banded`` are those of ``fingerprint_batches``.  A null text
    counts as empty; the fingerprint of a text without words is all ones.
    """
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name not in columns]
    added = [f"`{c}` binary" for c in columns.values()] + ["bands array<long>"] * bool(banded)
    return rows.mapInPandas(lambda batches: fingerprint_batches(batches, columns, banded), ", ".join(kept + added))


def likeness(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Estimated similarity of texts by their fingerprints, from 0 to 1."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, HASHES) for x in (a, b))
    return np.maximum(0, ((a == b).mean(axis=1) - BY_CHANCE) / (1 - BY_CHANCE))


def _filter_of(nodes: DataFrame) -> np.ndarray:
    """A bit array of fixed size in which the ``bit`` of every row is set."""
    parts = (nodes.groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    found = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for r in parts:
        found[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return found.ravel()


def _linked(nodes: list[int], sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all similar texts of one band, one for each text at most."""
    links, rest = [], list(range(len(nodes)))
    while rest:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest:
            own, far = reached.pop(), []
            for other in rest:
                small, large = sorted((len(sets[own]), len(sets[other])))
                common = (len(np.intersect1d(sets[own], sets[other], assume_unique=True))
                          if small >= similarity * large else 0)
                if large == 0 or common >= similarity * (small + large - common) > 0:
                    links.append((nodes[own], nodes[other]))
                    reached.append(other)
                else:
                    far.append(other)
            rest = far
    return links


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY,
                    prints: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest doc_id that links lead to.

    Two texts are linked if they share a band of their fingerprints and the
    Jaccard similarity of their shingle sets reaches ``similarity``.  Equal
    texts are collapsed first, so a band holds different texts only; a search
    from link to link then avoids comparing all pairs of a large group.  A band
    that very many texts share is cut into blocks, and every two blocks meet in
    a task of their own.  Bands shared by the same texts are searched once.
    Null and empty texts form one class.  ``prints`` (doc_id, bands), if given, are
    the bands of ``docs``, which are then not computed anew.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    digests = materialize(texts.select("doc_id", F.md5("text").alias("digest")))
    nodes = materialize(digests.groupBy("digest").agg(F.min("doc_id").alias("node")))

    if prints is None:
        prints = add_fingerprints(texts, {"text": "fingerprint"}, "text")
    bands = materialize(
        prints.select("doc_id", "bands").join(nodes.select("node"), F.col("doc_id") == F.col("node"))
        .dropDuplicates(["node"]).select("node", F.explode("bands").alias("band")))
    # Most bands have one text only; no more than their counts is moved for them.
    common = bands.groupBy("band").agg(F.count("*").alias("count")).where("count > 1")
    sharing = materialize(bands.join(common, "band"))
    members = [F.bit_xor(F.xxhash64("node")).alias("mixed"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("mixed_again")]
    shared = materialize(
        sharing.groupBy("band", "count").agg(*members)
        .groupBy("count", "mixed", "mixed_again").agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("count") / TEXTS_PER_BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meeting = sharing.join(shared, "band").select(
        "node", "band", own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    bit = lambda column: (F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1).alias("bit")
    candidates = _filter_of(sharing.select(bit("node")))

    def hashed(batches):
        hasher = Hasher()
        for batch in batches:
            at = batch["bit"].to_numpy() - 1
            batch = batch[candidates[at >> 3] >> (at & 7) & 1 == 1]
            yield pd.DataFrame({
                "node": batch["doc_id"],
                "shingles": [np.unique(hasher.shingles(t)).astype("<u4").tobytes() for t in batch["text"]]})

    # The filter lets a few others pass; the join with ``meeting`` is exact.
    firsts = texts.select("doc_id", "text", bit("doc_id")).mapInPandas(hashed, "node long, shingles binary")
    blocks = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]

    def links(batch: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, "<u4") for s in batch["shingles"]]
        return pd.DataFrame(_linked(batch["node"].tolist(), sets, similarity), columns=["a", "b"])

    classes = smallest_reachable(
        meeting.select("node", "band", *blocks).join(firsts.dropDuplicates(["node"]), "node")
        .groupBy("band", "low", "high").applyInPandas(links, "a long, b long"))
    named = materialize(nodes.join(classes, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class_id")))
    return digests.join(named, "digest").select("doc_id", "class_id")
