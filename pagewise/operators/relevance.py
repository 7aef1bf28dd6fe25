"""N-gram TF-IDF relevance of paragraphs to persona/task requests.

Term statistics are fitted once per distinct document set (requests listing
the same files share it), over the paragraphs of that set only:

* terms: lowercase word tokens (2+ of a-z0-9_), stop words removed, 1- to
  3-grams;
* df = paragraphs containing the term, total_tf = occurrences; terms with
  df > 0.85 N are dropped and the 10,000 most frequent kept (ties by term);
* idf = ln((1 + N) / (1 + df)) + 1; weights (1 + ln tf) * idf, L2-normalised.

Terms are counted once for each document, however many sets include it; the
paragraphs of the requested documents are computed once and checkpointed.  The
vocabularies of many sets are cut together (``pagewise.operators.vocabulary``).
Paragraphs are scored in blocks of document sets
(``pagewise.operators.scoring``); every filtered paragraph gets a score, zeros
included.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions import tokens as tk
from pagewise.operators import requests as rq
from pagewise.operators import scoring as sg
from pagewise.operators import vocabulary as vb
from pagewise.session import materialize

MAX_DF = 0.85
MAX_FEATURES = 10000
#: Pages of a document whose terms are counted in one task.
PAGES = 1024
TOP_K = 15
SUGGESTIONS = 10
SCORE_DIGITS = 12
FREQUENT = 0.01
PARA_KEY = ["doc_id", "page_number", "paragraph_id"]


def paragraph_terms(paragraphs: DataFrame) -> DataFrame:
    """(paragraph key, term, tf) for every term occurrence count of each paragraph."""
    # Dealt out by paragraph first, the texts are shuffled and not their many terms.
    with_terms = tk.with_terms(paragraphs.select(*PARA_KEY, "text").repartition(*PARA_KEY), "text")
    return (with_terms.select(*PARA_KEY, F.explode("terms").alias("term"))
            .groupBy(*PARA_KEY, "term").agg(F.count(F.lit(1)).alias("tf")))


def document_terms(pterms: DataFrame) -> DataFrame:
    """(doc_id, term, df, total_tf): paragraphs of the document with the term, and its occurrences."""
    return pterms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_tf"))


def document_sizes(paragraphs: DataFrame) -> DataFrame:
    """(doc_id, n_paragraphs)."""
    return paragraphs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_paragraphs"))


def counted_terms(paragraphs: DataFrame, key: list[str]) -> DataFrame:
    """(key, term, df, total_tf): paragraphs with the term, and its occurrences, for each ``key``.

    All paragraphs of a key are dealt to one task, so only texts are shuffled and no terms.
    """
    texts = paragraphs.select(*dict.fromkeys([*key, *PARA_KEY]), "text").repartition(*key)
    each = [c for c in texts.columns if c != "text"]
    # With explode, Spark would form all terms before the shuffle too, to look for empty texts.
    return (tk.with_terms(texts, "text").select(*each, F.explode_outer("terms").alias("term"))
            .where("term is not null").groupBy(*each, "term").agg(F.count(F.lit(1)).alias("tf"))
            .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_tf")))


def terms_by_pages(paragraphs: DataFrame) -> DataFrame:
    """(doc_id, words) for each paragraph, by stretches of a document's pages.

    ``fit_vocabulary`` counts the terms of a stretch together.
    """
    pages = F.floor(F.col("page_number") / PAGES)
    return (paragraphs.select("doc_id", "page_number", "text").repartition("doc_id", pages)
            .sortWithinPartitions("doc_id", "page_number").select("doc_id", tk.words(F.col("text")).alias("words")))


def _first_terms(stats: DataFrame, most: int) -> DataFrame:
    """The ``most`` most frequent terms of each document set, ties by term."""
    w = Window.partitionBy("doc_set_id").orderBy(F.col("total_tf").desc(), F.col("term"))
    return stats.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= most).drop("__r")


def _set_terms(sets: DataFrame, sizes: DataFrame, terms: DataFrame, max_df: float, max_features: int) -> DataFrame:
    """(doc_set_id, term, df, total_tf, n_paragraphs, parts): all terms that a vocabulary can keep.

    The terms of a large set are counted in parts, each of which gives its first
    ``max_features``; the first terms of the set are among those.
    """
    return vb.first_terms(sets, sizes, terms, max_df, max_features)


def fit_vocabulary(sets: DataFrame, sizes: DataFrame, terms: DataFrame,
                   max_df: float = MAX_DF, max_features: int = MAX_FEATURES) -> DataFrame:
    """(doc_set_id, term, df, total_tf, idf, n_paragraphs) per kept term.

    ``sizes`` and ``terms`` are the statistics of each document, so a document in
    many sets is counted once.  ``terms`` may also be the words of paragraphs, as
    ``terms_by_pages`` gives them.
    """
    found = materialize(_set_terms(sets, sizes, terms, max_df, max_features))
    large = materialize(_first_terms(found.where("parts > 1"), max_features))
    stats = (found.where("parts = 1").unionByName(large)
             .select("doc_set_id", "term", "df", "total_tf", "n_paragraphs"))
    idf = F.log((F.lit(1.0) + F.col("n_paragraphs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return stats.withColumn("idf", idf)


def frequent_terms(sets: DataFrame, paragraphs: DataFrame, share: float = FREQUENT) -> DataFrame:
    """(doc_set_id, term, approx_df): terms in at least ``share`` of a set's paragraphs.

    Terms are counted once for each document.  A set leaves out the rarest terms of each
    of its documents, which together can be in less than half of ``share`` of its
    paragraphs; counts are too low by less than that.  So a long document gives each
    of its sets a few terms only.
    """
    sized = sets.join(document_sizes(paragraphs), "doc_id")
    error = F.lit(share / 2) * F.sum("n_paragraphs")
    least = sized.groupBy("doc_set_id").agg(error.alias("least"), (error / F.count(F.lit(1))).alias("least_here"))
    members = materialize(sized.join(least, "doc_set_id").select("doc_set_id", "doc_id", "least", "least_here"))
    terms = (tk.with_terms(paragraphs.select("doc_id", "text"), "text")
             .select("doc_id", F.explode(F.array_distinct("terms")).alias("term"))
             .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("df")))
    lowest = members.groupBy("doc_id").agg(F.min("least_here").alias("lowest"))
    return (terms.join(F.broadcast(lowest), "doc_id").where("df >= lowest")
            .join(F.broadcast(members), "doc_id").where("df >= least_here")
            .groupBy("doc_set_id", "term").agg(F.sum("df").alias("approx_df"), F.first("least").alias("least"))
            .where("approx_df >= least").select("doc_set_id", "term", "approx_df"))


def _normalise(raw: DataFrame, key: list[str]) -> DataFrame:
    norms = raw.groupBy(*key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("__norm"))
    return (raw.join(norms, key, "inner")
            .where(F.col("__norm") > 0)
            .withColumn("weight", F.col("raw") / F.col("__norm"))
            .drop("raw", "__norm"))


def paragraph_weights(sets: DataFrame, pterms: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc_set_id, paragraph key, term, weight): unit-length TF-IDF vectors."""
    raw = (pterms.join(sets, "doc_id", "inner")
           .join(vocab.select("doc_set_id", "term", "idf"), ["doc_set_id", "term"], "inner")
           .withColumn("raw", (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf"))
           .drop("tf", "idf"))
    return _normalise(raw, ["doc_set_id", *PARA_KEY])


def query_text(role="persona.role", task="job_to_be_done.task"):
    """task, task, role, role, task joined by single spaces."""
    r, t = F.col(role), F.col(task)
    return F.concat_ws(" ", t, t, r, r, t)


def query_weights(valid: DataFrame, req_sets: DataFrame, vocab: DataFrame) -> DataFrame:
    """(request_id, doc_set_id, term, weight): unit-length query vectors."""
    texts = valid.select("request_id", query_text().alias("query_text"))
    q = materialize(tk.with_terms(texts, "query_text", fold_accents=True)
                    .select("request_id", F.explode("terms").alias("term"))
                    .groupBy("request_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    # Few terms of a vocabulary are in any request, and only those are shuffled.
    asked = vocab.join(F.broadcast(q.select("term").distinct()), "term", "left_semi")
    raw = (q.join(req_sets.select("request_id", "doc_set_id"), "request_id", "inner")
           .join(asked.select("doc_set_id", "term", "idf"), ["doc_set_id", "term"], "inner")
           .withColumn("raw", (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf"))
           .drop("tf", "idf"))
    return _normalise(raw, ["request_id", "doc_set_id"])


def top_k(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best paragraphs per request, zero scores allowed; ties by
    (document, page_number, paragraph_id) descending."""
    # Sums differ beyond these digits from run to run; equal paragraphs must tie.
    scores = scores.withColumn("score", F.round("score", SCORE_DIGITS))
    w = Window.partitionBy("request_id").orderBy(
        F.col("score").desc(), F.col("document").desc(), F.col("page_number").desc(),
        F.col("paragraph_id").desc())
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= F.lit(k))
            .select("request_id", "rank", "doc_id", "document", "page_number", "paragraph_id",
                    F.col("score").alias("tfidf_score"), F.col("score").alias("final_score")))


class Ranking:
    """All intermediate tables of one ranking run, built lazily from inputs.

    ``valid`` = valid requests, ``req_docs`` = request_documents rows,
    ``paragraphs`` = paragraph table with text.
    """

    def __init__(self, valid: DataFrame, req_docs: DataFrame, paragraphs: DataFrame,
                 k: int = TOP_K, max_df: float = MAX_DF, max_features: int = MAX_FEATURES):
        self.valid = valid
        self.req_docs = req_docs
        self.sets = rq.document_sets(req_docs)
        self.req_sets = rq.request_sets(req_docs)
        self._all_paragraphs = paragraphs
        self.k, self.max_df, self.max_features = k, max_df, max_features

    # The tables below feed several branches each, so each is computed once
    # (checkpointed) on first use.
    @cached_property
    def paragraphs(self) -> DataFrame:
        """Paragraphs (with text) of the documents that some request lists."""
        used = self.sets.select("doc_id").distinct()
        return materialize(self._all_paragraphs.join(used, "doc_id", "left_semi"))

    @cached_property
    def filtered(self) -> DataFrame:
        return rq.filter_paragraphs(self.req_docs, self.paragraphs)

    @cached_property
    def pterms(self) -> DataFrame:
        return paragraph_terms(self.paragraphs)

    @cached_property
    def doc_terms(self) -> DataFrame:
        return terms_by_pages(self.paragraphs)

    @cached_property
    def sizes(self) -> DataFrame:
        return document_sizes(self.paragraphs)

    @cached_property
    def vocab(self) -> DataFrame:
        return fit_vocabulary(self.sets, self.sizes, self.doc_terms, self.max_df, self.max_features)

    @cached_property
    def qweights(self) -> DataFrame:
        """Unit query vectors; small, but their accent folding runs in Python."""
        return materialize(query_weights(self.valid, self.req_sets, self.vocab))

    def vocabulary(self) -> DataFrame:
        return (self.vocab.join(self.req_sets.select("request_id", "doc_set_id"), "doc_set_id")
                .select("request_id", "term", "df", "total_tf", "idf"))

    def paragraph_weights(self) -> DataFrame:
        return paragraph_weights(self.sets, self.pterms, self.vocab)

    def query_weights(self) -> DataFrame:
        return self.qweights

    def scores(self) -> DataFrame:
        """Cosine score of every paragraph of each request's documents; 0 without overlap."""
        return self._scores()

    def _scores(self, most: int | None = None) -> DataFrame:
        blocks = materialize(sg.blocks_of_sets(self.sets, self.sizes))
        packed = sg.packed_sets(self.req_sets, self.vocab, self.qweights)
        return sg.request_scores(self.paragraphs, blocks, packed, most)

    def top_k(self) -> DataFrame:
        return top_k(self._scores(self.k), self.k)

    def document_frequencies(self, share: float = FREQUENT) -> DataFrame:
        """Approximate document frequency of every frequent term, per request."""
        return (frequent_terms(self.sets, self.paragraphs, share)
                .join(self.req_sets.select("request_id", "doc_set_id"), "doc_set_id")
                .select("request_id", "term", "approx_df"))

    def set_fits(self) -> DataFrame:
        """Per distinct document set: requests, catalogued documents, N, vocabulary size."""
        reqs = self.req_sets.groupBy("doc_set_id", "doc_set").agg(
            F.count(F.lit(1)).alias("requests"))
        docs = self.sets.groupBy("doc_set_id").agg(F.count(F.lit(1)).alias("documents"))
        n = (self.sets.join(self.sizes, "doc_id").groupBy("doc_set_id")
             .agg(F.sum("n_paragraphs").alias("paragraphs")))
        v = self.vocab.groupBy("doc_set_id").agg(F.count(F.lit(1)).alias("vocabulary"))
        return (reqs.join(docs, "doc_set_id", "left").join(n, "doc_set_id", "left")
                .join(v, "doc_set_id", "left")
                .select("doc_set", "requests",
                        F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
                        F.coalesce("paragraphs", F.lit(0)).cast("long").alias("paragraphs"),
                        F.coalesce("vocabulary", F.lit(0)).cast("long").alias("vocabulary")))


def suggested_documents(valid: DataFrame, paragraphs: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` documents that match each request best among those it doesn't list.

    All paragraphs share one vocabulary.  A document counts by its best
    paragraph (the first page on ties); documents without a common term are
    left out.  Scores are compared to 12 digits, as sums differ beyond them.
    """
    paragraphs = materialize(paragraphs.select(*PARA_KEY, "document", "text"))
    everything = F.lit(0).cast("long").alias("doc_set_id")
    sets = paragraphs.select("doc_id").distinct().select(everything, "doc_id")
    vocab = fit_vocabulary(sets, document_sizes(paragraphs), terms_by_pages(paragraphs))
    requests = valid.select("request_id", everything)
    queries = materialize(query_weights(valid, requests, vocab))
    # So many documents are enough, even if the request lists the best ones.
    most = k + (valid.agg(F.max(F.size("documents"))).first()[0] or 0)
    best = (sg.best_documents(paragraphs, sg.packed_sets(requests, vocab, queries), most)
            .groupBy("request_id", "doc_id")
            .agg(F.max(F.struct("score", (-F.col("page_number")).alias("before"))).alias("best"))
            .select("request_id", "doc_id", "best.score", (-F.col("best.before")).alias("page_number")))
    listed = valid.select("request_id", F.explode("documents.filename").alias("document")).distinct()
    ranking = Window.partitionBy("request_id").orderBy(F.col("score").desc(), "doc_id")
    return (best.join(paragraphs.select("doc_id", "document").distinct(), "doc_id")
            .join(listed, ["request_id", "document"], "left_anti")
            .withColumn("rank", F.row_number().over(ranking).cast("int")).where(F.col("rank") <= k)
            .select("request_id", "rank", "doc_id", "document", "page_number",
                    F.least("score", F.lit(1.0)).alias("score")))
