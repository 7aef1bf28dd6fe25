"""The first terms of many document sets at a time.

A document gives its terms to a block of sets in a few rows, each a sorted text of
terms with their counts, and not in a row for each term and set.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.operators import scoring as sg
from pagewise.session import materialize

#: Blocks of paragraphs whose terms are counted in one task.
BLOCKS = 1
#: Words whose terms are formed at a time; a longer paragraph stays whole.
WORDS = 1 << 20
COLUMNS = "doc_set_id long, term string, df long, total_tf long, n_paragraphs long, parts long"

# Workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _counted(paragraphs: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """The packed terms of some paragraphs, given by doc_id and words."""
    paragraph, one = (f(paragraphs["words"]) for f in (pc.list_parent_indices, pc.list_flatten))
    two = pc.binary_join_element_wise(one[:-1], one[1:], " ").filter(pc.equal(paragraph[:-1], paragraph[1:]))
    three = pc.binary_join_element_wise(one[:-2], one[1:-1], one[2:], " ").filter(pc.equal(paragraph[:-2], paragraph[2:]))
    of = [paragraph, *(paragraph[:-n].filter(pc.equal(paragraph[:-n], paragraph[n:])) for n in (1, 2))]
    coded = pa.concat_arrays([one, two, three]).dictionary_encode()
    terms, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    part = pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False) % parts if parts > 1 else np.zeros(len(terms))
    n, most = len(paragraphs), len(terms)
    pairs, tf = np.unique(code * n + np.concatenate([x.to_numpy() for x in of]), return_counts=True)
    term, documents = pairs // n, np.unique(paragraphs["doc_id"].to_numpy(), return_inverse=True)
    row = documents[1][pairs % n] * parts + part[term].astype(np.int64)
    keys, at, df = np.unique(row * most + term, return_inverse=True, return_counts=True)
    begin = np.flatnonzero(np.diff(keys // most, prepend=-1))
    row, offsets = keys[begin] // most, pa.array(np.append(begin, len(keys)), pa.int32())
    lists = lambda values: pa.ListArray.from_arrays(offsets, values)
    return pa.record_batch({
        "doc_id": documents[0][row // parts], "part": row % parts,
        "terms": pc.binary_join(lists(terms.take(pa.array(keys % most))), "\n"),
        "df": lists(pa.array(df, pa.int64())), "total_tf": lists(pa.array(np.bincount(at, tf).astype(np.int64)))})


def packed_terms(terms: DataFrame, parts: int) -> DataFrame:
    """(doc_id, part, terms, df, total_tf): the terms of a document, one to a line, and their counts.

    ``terms`` are counted terms of documents, or the words of each paragraph.  A document
    can have several rows for a part, to be summed.
    """
    if "words" not in terms.columns:
        part = F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part")
        found = F.sort_array(F.collect_list(F.struct("term", "df", "total_tf"))).alias("t")
        return (terms.groupBy("doc_id", part).agg(found)
                .select("doc_id", "part", F.concat_ws("\n", "t.term").alias("terms"), "t.df", "t.total_tf"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch["words"]).to_numpy())
            cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, WORDS), "right"))
            for begin, end in zip(cuts, [*cuts[1:], len(batch)]):
                yield _counted(batch.slice(begin, end - begin), parts)

    return (terms.select("doc_id", "words")
            .mapInArrow(counted, "doc_id long, part long, terms string, df array<long>, total_tf array<long>"))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _least_total(longest: tuple[np.ndarray, np.ndarray], df: np.ndarray, most_df: float, most: int) -> int:
    """No set has a term with a lower total among its first ``most``.

    Every set includes the longest document, given by its terms and their counts.  Terms
    that are too common for some set, at most those above ``most_df``, may be left out.
    """
    totals = np.bincount(*longest, len(df))
    most += np.count_nonzero(df > most_df)
    return max(1, int(np.partition(totals, -most)[-most])) if most <= len(totals) else 1


def _first(own: pa.Table, sets: pa.Table, max_df: float, most: int) -> pa.Table:
    """The ``most`` most frequent terms of each set, ties by term, without too common ones."""
    lists = pc.split_pattern(own["terms"], "\n")
    coded = pa.concat_arrays(pc.list_flatten(lists).chunks).dictionary_encode()
    term, df, total_tf = coded.indices.to_numpy(), _flat(own["df"]), _flat(own["total_tf"])
    documents, begin = own["doc_id"].to_numpy(), np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))

    def of(doc_ids: list[int], *columns: np.ndarray) -> list[np.ndarray]:
        rows = [slice(begin[r], begin[r + 1]) for r in np.flatnonzero(np.isin(documents, doc_ids))]
        return [np.concatenate([c[r] for r in rows] or [c[:0]]) for c in columns]

    least = _least_total(of([sets["of_longest"][0].as_py()], term, total_tf), np.bincount(term, df),
                         max_df * pc.min(sets["n_paragraphs"]).as_py(), most)
    # Only terms that can be among the first ones of a set are sorted and compared.
    possible = np.flatnonzero(np.bincount(term, total_tf) >= least)
    words = coded.dictionary.take(pa.array(possible))
    order = pc.sort_indices(words).to_numpy()
    words, place = words.take(pa.array(order)), np.full(len(coded.dictionary), -1)
    place[possible[order]] = np.arange(len(order))
    term = place[term]
    found = []
    for s in sets.select(["doc_set_id", "doc_ids", "n_paragraphs", "parts"]).to_pylist():
        at, *counts = of(s["doc_ids"], term, total_tf, df)
        total, n = (np.bincount(at[at >= 0], c[at >= 0], len(words)).astype(np.int64) for c in counts)
        kept = np.flatnonzero((total > 0) & (n <= max_df * s["n_paragraphs"]))
        if len(kept) > most:
            least = np.partition(total[kept], -most)[-most]
            above = kept[total[kept] > least]
            kept = np.concatenate([above, kept[total[kept] == least][:most - len(above)]])
        same = {c: np.full(len(kept), s[c], np.int64) for c in ("doc_set_id", "n_paragraphs", "parts")}
        found.append(pa.table({"doc_set_id": same["doc_set_id"], "term": words.take(pa.array(kept)), "df": n[kept],
                               "total_tf": total[kept], "n_paragraphs": same["n_paragraphs"], "parts": same["parts"]}))
    return pa.concat_tables(found)


def first_terms(sets: DataFrame, sizes: DataFrame, terms: DataFrame, max_df: float, most: int) -> DataFrame:
    """(doc_set_id, term, df, total_tf, n_paragraphs, parts): the ``most`` first terms of each part of a set."""
    blocks = (sg.blocks_of_sets(sets, sizes).join(sizes, "doc_id")
              .withColumn("parts", F.ceil(F.col("parts") / BLOCKS)))
    blocks = materialize(blocks)
    parts = blocks.agg(F.max("parts")).first()[0] or 1

    def first(own: pa.Table, given: pa.Table) -> pa.Table:
        if not len(own) or not len(given):
            return pa.table({"doc_set_id": pa.array([], pa.int64()), "term": pa.array([], pa.string()), **{
                c: pa.array([], pa.int64()) for c in ("df", "total_tf", "n_paragraphs", "parts")}})
        return _first(own, given, max_df, most)

    members = blocks.select("doc_id", "longest", "chunk", "parts").distinct()
    left = (packed_terms(terms, parts).join(F.broadcast(members), "doc_id")
            .select("longest", "chunk", F.pmod("part", "parts").alias("part"), "doc_id", "terms", "df", "total_tf"))
    right = (blocks.groupBy("doc_set_id", "longest", "chunk", "parts")
             .agg(F.collect_set("doc_id").alias("doc_ids"), F.sum("n_paragraphs").alias("n_paragraphs"))
             .select("doc_set_id", F.col("longest").alias("of_longest"), F.col("chunk").alias("of_chunk"), "parts",
                     "doc_ids", "n_paragraphs", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("of_part")))
    return (left.groupBy("longest", "chunk", "part").cogroup(right.groupBy("of_longest", "of_chunk", "of_part"))
            .applyInArrow(first, COLUMNS))
