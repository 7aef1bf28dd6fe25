"""Cosine scores of whole paragraph tables, many document sets at a time.

A long document that many sets share would meet each set's vocabulary term by
term.  Here its paragraphs are sent once to a block of sets as lists of word
hashes, and each set's weights are applied to them as arrays.  What is shuffled
grows with the paragraphs and the vocabularies, not with their pairs.

Terms are compared by 64-bit keys.  Two terms of one document set share a key with a
probability of about one in a billion.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.functions import tokens as tk

PARA_KEY = ["doc_id", "page_number", "paragraph_id"]
#: Sets that meet a document's paragraphs in one task, and paragraphs in one task.
SETS = 256
PARAGRAPHS = 65536
#: The key of a term is that of its first word and the turned ones of the others.
TURNS = (21, 42)
DIGITS = 12

# Workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def term_key(term: Column) -> Column:
    """A 64-bit key for a term of one to three words."""
    keys = F.transform(F.split(term, " "), lambda w: F.xxhash64(w))
    found = F.get(keys, 0)
    for k, n in enumerate(TURNS, 1):
        key = F.coalesce(F.get(keys, k), F.lit(0).cast("long"))
        found = found.bitwiseXOR(F.shiftleft(key, n).bitwiseOR(F.shiftrightunsigned(key, 64 - n)))
    return found


def _turned(keys: np.ndarray, n: int) -> np.ndarray:
    return (keys << np.uint64(n)) | (keys >> np.uint64(64 - n))


def _joined(lists) -> np.ndarray:
    return np.concatenate([np.asarray(x) for x in lists]) if len(lists) else np.empty(0, "int64")


def term_counts(words: pd.Series, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, paragraph, occurrences) for the terms in the sorted ``vocabulary``, by term."""
    n = len(words)
    paragraph = np.repeat(np.arange(n), [len(w) for w in words])
    one = _joined(words).astype("int64").view("uint64")
    two = one[:-1] ^ _turned(one[1:], TURNS[0])
    three = two[:-1] ^ _turned(one[2:], TURNS[1])
    whole = [np.ones(len(one), bool), paragraph[:-1] == paragraph[1:], paragraph[:-2] == paragraph[2:]]
    keys = np.concatenate([k[w] for k, w in zip((one, two, three), whole)]).view("int64")
    paragraph = np.concatenate([paragraph[:len(w)][w] for w in whole])
    if not len(vocabulary):
        keys = keys[:0]
    term = np.minimum(np.searchsorted(vocabulary, keys), max(len(vocabulary) - 1, 0))
    known = vocabulary[term] == keys
    pairs, counts = np.unique(term[known] * n + paragraph[:len(keys)][known], return_counts=True)
    return pairs // n, pairs % n, counts


def scores(paragraphs: pd.DataFrame, sets: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each request of ``sets``: its id, the places of its paragraphs, and their scores."""
    n = len(paragraphs)
    vocabulary = np.unique(_joined(sets["terms"]).astype("int64"))
    term, paragraph, counts = term_counts(paragraphs["words"], vocabulary)
    weight = 1 + np.log(counts)
    begin = np.searchsorted(term, np.arange(len(vocabulary) + 1))
    for s in sets.itertuples():
        idf = np.zeros(len(vocabulary))
        idf[np.searchsorted(vocabulary, s.terms)] = s.idf
        raw = weight * idf[term]
        norm = np.sqrt(np.bincount(paragraph, raw * raw, n))
        own = np.flatnonzero(np.isin(paragraphs["doc_id"], s.doc_ids)) if s.doc_ids is not None else np.arange(n)
        order = np.argsort(s.query_requests, kind="stable")
        requests, terms, weights = (np.asarray(x)[order] for x in (s.query_requests, s.query_terms, s.query_weights))
        for request in s.requests:
            of = slice(*np.searchsorted(requests, [request, request + 1]))
            at = np.searchsorted(vocabulary, terms[of])
            rows = _joined([np.arange(begin[t], begin[t + 1]) for t in at])
            matched = raw[rows] * np.repeat(weights[of], begin[at + 1] - begin[at])
            dot = np.bincount(paragraph[rows], matched, n)
            score = np.divide(dot, norm, out=np.zeros(n), where=norm > 0)
            yield request, own, np.minimum(score, 1.0)[own]


def packed_sets(req_sets: DataFrame, vocab: DataFrame, qweights: DataFrame) -> DataFrame:
    """One row for each document set: its vocabulary, requests and query weights as arrays."""
    terms = (vocab.select("doc_set_id", F.struct(term_key(F.col("term")).alias("term"), "idf").alias("v"))
             .groupBy("doc_set_id").agg(F.collect_list("v").alias("v")))
    queries = (qweights.select("doc_set_id", F.struct("request_id", term_key(F.col("term")).alias("term"), "weight").alias("q"))
               .groupBy("doc_set_id").agg(F.collect_list("q").alias("q")))
    filled = lambda c, kind: F.coalesce(F.col(c), F.array().cast(f"array<{kind}>"))
    return (req_sets.groupBy("doc_set_id").agg(F.collect_set("request_id").alias("requests"))
            .join(terms, "doc_set_id", "left").join(queries, "doc_set_id", "left")
            .select("doc_set_id", "requests", filled("v.term", "bigint").alias("terms"), filled("v.idf", "double").alias("idf"),
                    filled("q.request_id", "bigint").alias("query_requests"), filled("q.term", "bigint").alias("query_terms"),
                    filled("q.weight", "double").alias("query_weights")))


def blocks_of_sets(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """(doc_set_id, doc_id, longest, chunk, parts): sets with the same longest document share blocks."""
    sized = sets.join(sizes, "doc_id")
    longest = sized.groupBy("doc_set_id").agg(F.max(F.struct("n_paragraphs", "doc_id"))["doc_id"].alias("longest"))
    chunks = longest.groupBy("longest").agg(F.ceil(F.count("*") / SETS).alias("chunks"))
    blocks = (longest.join(chunks, "longest")
              .select("doc_set_id", "longest", F.pmod(F.xxhash64("doc_set_id"), "chunks").alias("chunk")))
    members = sized.join(blocks, "doc_set_id")
    parts = (members.select("longest", "chunk", "doc_id", "n_paragraphs").distinct()
             .groupBy("longest", "chunk").agg(F.ceil(F.sum("n_paragraphs") / PARAGRAPHS).alias("parts")))
    return members.join(parts, ["longest", "chunk"]).select("doc_set_id", "doc_id", "longest", "chunk", "parts")


def word_keys(text: Column) -> Column:
    return F.transform(tk.words(text), lambda w: F.xxhash64(w))


def _rows(own: pd.DataFrame, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """The rows of ``own`` at the places found for each request, with request and score."""
    rows = own.iloc[_joined([at for _, at, _ in found])]
    requests = np.repeat(np.array([r for r, _, _ in found], "int64"), [len(at) for _, at, _ in found])
    return rows.assign(request_id=requests, score=_joined([score for _, _, score in found]).astype("float64"))


def best_documents(paragraphs: DataFrame, packed: DataFrame, most: int) -> DataFrame:
    """(request_id, doc_id, page_number, score) of the paragraphs that match requests best.

    All paragraphs count for every request.  There is a row for each part of a document
    that can be among the request's first ``most``: by score, then by document.  The
    page is the first one with that score; documents without a common term have no row.
    """
    columns = ["request_id", "doc_id", "page_number", "score"]

    def best(own: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["doc_id", "page_number"], ignore_index=True)
        begin = np.flatnonzero(np.diff(own["doc_id"], prepend=own["doc_id"].iloc[:1] - 1)) if len(own) else np.empty(0, int)
        end = np.append(begin[1:], len(own))
        found = []
        for request, _, score in scores(own, sets) if len(own) else ():
            score = np.round(score, DIGITS)
            highest = np.maximum.reduceat(score, begin)
            matching = np.flatnonzero(highest > 0)
            first = matching[np.argsort(-highest[matching], kind="stable")][:most]
            at = np.array([begin[d] + np.argmax(score[begin[d]:end[d]]) for d in first], "int64")
            found.append((request, at, highest[first]))
        return _rows(own, found)[columns]

    parts = max(1, -(-4 * paragraphs.count() // PARAGRAPHS))
    # Neighbouring pages stay together, so a part has few documents.
    part = F.pmod(F.xxhash64("doc_id", F.floor(F.col("page_number") / 64)), F.lit(parts)).alias("part")
    left = paragraphs.select(part, "doc_id", "page_number", word_keys(F.col("text")).alias("words"))
    right = (packed.withColumn("doc_ids", F.lit(None).cast("array<bigint>"))
             .withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    return (left.groupBy("part").cogroup(right.groupBy("of_part"))
            .applyInPandas(best, "request_id long, doc_id long, page_number int, score double"))


def request_scores(paragraphs: DataFrame, blocks: DataFrame, packed: DataFrame, most: int | None = None) -> DataFrame:
    """Score of every paragraph of each request's documents, zeros included.

    With ``most``, scores have 12 digits, and only rows that can be among a
    request's first ``most`` are returned: by score, document, page and paragraph,
    all descending.
    """
    columns = ["request_id", "doc_id", "document", "page_number", "paragraph_id", "score"]

    def scored(own: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["document", "page_number", "paragraph_id"], ignore_index=True)
        found = []
        for request, at, score in scores(own, sets) if len(own) else ():
            if most is not None:
                score = np.round(score, DIGITS)
                first = np.lexsort((at, score))[::-1][:most]
                at, score = at[first], score[first]
            found.append((request, at, score))
        return _rows(own, found)[columns]

    members = blocks.select("doc_id", "longest", "chunk", "parts").distinct()
    part = F.pmod(F.xxhash64(*PARA_KEY), "parts").alias("part")
    left = (paragraphs.select(*PARA_KEY, "document", word_keys(F.col("text")).alias("words")).join(members, "doc_id")
            .select("longest", "chunk", part, *PARA_KEY, "document", "words"))
    right = (blocks.groupBy("doc_set_id", "longest", "chunk", "parts").agg(F.collect_set("doc_id").alias("doc_ids"))
             .join(packed, "doc_set_id")
             .select(F.col("longest").alias("of_longest"), F.col("chunk").alias("of_chunk"), "doc_ids", *packed.columns,
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("of_part")))
    return (left.groupBy("longest", "chunk", "part").cogroup(right.groupBy("of_longest", "of_chunk", "of_part"))
            .applyInPandas(scored, "request_id long, doc_id long, document string, page_number int, "
                                   "paragraph_id int, score double"))
