"""Group near-duplicate documents by the bit distance of their SimHash.

Finding all fingerprints within a few bits of each other:

1. Every fingerprint is cut into 32 segments of two bits and mapped to its
   bit counts, one number from 0 to 2 for each segment.  The Manhattan
   distance of two such vectors never exceeds the bit distance.
2. The vectors are joined on a grid.  A difference of d bits touches at most
   d segments, so if the segments form d + 3 groups, at least three groups
   agree in full.  Each choice of three groups is one grid; vectors that share
   a cell in one of them are compared.
3. A pair within the Manhattan distance is verified on the real bits.

Counts are stored as segments with their ones moved to the low end, so the
Manhattan distance is the number of bits in which two vectors differ.

Only distinct fingerprints take part, so copies cost nothing.  Within a cell a
search from link to link removes what it has reached, so a cell full of near
copies takes about one comparison each, and yields one link for each member
instead of all pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.components import smallest_reachable
from pagewise.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS = 32
BLOCK = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits: each is set if it is set in over half the shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = sum(np.unpackbits(hashes[at:at + BLOCK].view(np.uint8), bitorder="little")
               .reshape(-1, 64).sum(axis=0, dtype=np.uint32) for at in range(0, count, BLOCK))
    return int(np.packbits(ones.astype(np.int64) * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit SimHash as a signed number."""

    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "bits": [simhash(t, shingle_words) for t in batch["text"]]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, bits long")


def segment_counts(bits: Column) -> Column:
    """Bit counts of the two-bit segments, as ones at each segment's low end."""
    low, after = F.lit(0x5555555555555555), F.shiftrightunsigned(bits, 1)
    either, both = bits.bitwiseOR(after), bits.bitwiseAND(after)
    return either.bitwiseAND(low).bitwiseOR(F.shiftleft(both.bitwiseAND(low), 1))


def grid_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of the segments that each grid compares."""
    groups = np.array_split(np.arange(SEGMENTS), max_bits + 3)
    masks = [sum(3 << 2 * int(s) for g in chosen for s in g) for chosen in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked(bits: np.ndarray, counts: np.ndarray, nodes: np.ndarray, max_bits: int) -> list:
    """Links that connect all members of one cell that are connected within it."""
    links = []
    while len(bits) > 1:
        reached, (bits, counts, nodes) = [(bits[0], counts[0], nodes[0])], (bits[1:], counts[1:], nodes[1:])
        while reached and len(bits):
            own_bits, own_counts, own_node = reached.pop()
            near = np.bitwise_count(counts ^ own_counts) <= max_bits
            near[near] = np.bitwise_count(bits[near] ^ own_bits) <= max_bits
            if near.any():
                links += [(own_node, n) for n in nodes[near]]
                reached += zip(bits[near], counts[near], nodes[near])
                bits, counts, nodes = bits[~near], counts[~near], nodes[~near]
    return links


def _cell_links(max_bits: int):
    """Stream rows sorted by cell and search every cell with two or more members."""

    def run(batches):
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            starts = _starts(batch)
            kept = batch.iloc[starts[-1]:]
            yield from search(batch.iloc[:starts[-1]], starts)
        if kept is not None:
            yield from search(kept, np.array([0, len(kept)]))

    def _starts(batch):
        grid, cell = batch["grid"].to_numpy(), batch["cell"].to_numpy()
        new = np.flatnonzero((grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])) + 1
        return np.concatenate(([0], new))

    def search(rows, starts):
        bits, counts = (rows[c].to_numpy().view(np.uint64) for c in ("bits", "counts"))
        nodes = rows["node"].to_numpy()
        sizes = np.diff(starts)
        two = starts[:-1][sizes == 2]
        near = np.bitwise_count(counts[two] ^ counts[two + 1]) <= max_bits
        near &= np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits
        links = list(zip(nodes[two[near]], nodes[two[near] + 1]))
        for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            links += linked(*(x[start:start + size] for x in (bits, counts, nodes)), max_bits)
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest doc_id that links lead to.  Words
    are split at ASCII white space and compared without regard to the case of
    A to Z.  Null and empty texts have fingerprint zero and are linked like any
    other.  Rows with one doc_id count as one document.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    grids = F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m))
                                   for m in grid_masks(max_bits)])).alias("grid", "cell")
    cells = (distinct.where("node is not null").withColumn("counts", segment_counts(F.col("bits")))
             .select(grids, "bits", "counts", "node")
             .repartition("grid", "cell").sortWithinPartitions("grid", "cell"))
    merged = smallest_reachable(cells.mapInPandas(_cell_links(max_bits), "a long, b long"))
    named = materialize(distinct.join(merged, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group, one with the smallest doc_id.

    Rows are told apart by a number of their own, so repeated rows, rows that share
    a doc_id and rows without one are treated like any others.
    """
    number = "row"
    while number in docs.columns:
        number += "_"
    # Written once, as the numbers could change if the rows were read again.
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), shingle_words, max_bits)
    kept = (rows.select(F.col(number).alias("row"), F.col("doc_id").alias("id"))
            .join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
            .select(F.col("first.row").alias(number)))
    # Both grow with the documents, so they are dealt by number at any size.
    return rows.join(kept.hint("shuffle_hash"), number, "left_semi").drop(number)
