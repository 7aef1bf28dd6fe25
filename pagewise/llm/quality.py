"""Judge documents by a character n-gram language model of trusted text.

The model is an interpolated modified Kneser-Ney model over the characters of
the text as they are, in any script.  It grows with the text.

* Training: every task counts the different n-grams of its documents, the counts
  are added up per n-gram.  Counts of shorter n-grams, discounts and probabilities
  follow by grouping and joining these tables.  N-grams that only other documents
  have get their probability from shorter ones in the same way.
* Scoring: the n-gram table is cut into shards, more of them the larger it is.
  Each document's n-gram counts go to the shards that hold their n-grams, packed for
  many documents at a time.  A shard returns its part of each document's log
  probability, and the sum of the parts gives the perplexity.  No text is shuffled
  for it.

A document is rejected if its perplexity lies outside the range that trusted
documents of its language and length have, at the given quantiles.  Text that
is too regular (one phrase repeated) falls below that range, junk above it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.session import materialize

#: The characters of an n-gram, as columns.
SYMBOLS = ["c1", "c2", "c3", "c4"]
ORDER = len(SYMBOLS)
#: Large odd numbers; the sum of an n-gram's characters times these is its key.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
TAIL = 0.002
LEAST_TRUSTED = 50
LONGEST_CLASS = 12
BLOCK = 1 << 22
#: N-grams in one shard of the table, about, and shards at least.
SHARD_NGRAMS, LEAST_SHARDS = 1_000_000, 7
#: Characters whose n-grams meet one copy of a shard, about, for each shard there is.
PART_CHARACTERS = 35_000_000
#: N-grams packed into one set of rows.
PACKED = 1 << 21
NO_ID = -(1 << 63)
#: Decimal places of a logarithm of perplexity.
LOG_DIGITS = 4


def ngram_blocks(text: str):
    """The characters of ``text`` after three line ends, and the key of the n-gram
    that ends at each, in blocks."""
    characters = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-32-le"), "<u4")
    for at in range(0, len(characters) - ORDER + 1, BLOCK):
        block = characters[at:at + BLOCK + ORDER - 1]
        size = len(block) - ORDER + 1
        keys = np.zeros(size, np.uint64)
        for k, factor in enumerate(FACTORS):
            keys += block[k:k + size] * factor
        yield block, keys.view(np.int64)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``key``, characters, ``n`` and ``trusted`` of each n-gram of the column ``text``: how often
    it occurs in all rows and in those where ``trusted`` holds."""
    columns = ["key", *SYMBOLS, "n", "trusted"]

    def merged(found: list) -> pd.DataFrame:
        return pd.concat(found).groupby(columns[:-2], sort=False, as_index=False).sum()

    def counted(blocks: list, keys: list, trusted: list) -> pd.DataFrame:
        known = np.repeat(trusted, [len(k) for k in keys])
        starts = np.concatenate([np.arange(len(k)) for k in keys]) + np.repeat(
            np.cumsum([0, *[len(b) for b in blocks[:-1]]]), [len(k) for k in keys])
        characters, keys = np.concatenate(blocks).astype(np.int32), np.concatenate(keys)
        place, different = pd.factorize(keys)
        first = np.empty(len(different), np.int64)
        first[place] = np.arange(len(keys))  # any place where the n-gram stands
        return pd.DataFrame({
            "key": different, **{c: characters[starts[first] + k] for k, c in enumerate(SYMBOLS)},
            "n": np.bincount(place, minlength=len(different)),
            "trusted": np.bincount(place[known], minlength=len(different))})

    def run(batches):
        found, rows, blocks, keys, trusted, size = [], 0, [], [], [], 0
        for batch in batches:
            for text, known in zip(batch["text"], batch["trusted"]):
                for block, codes in ngram_blocks(text):
                    blocks.append(block), keys.append(codes), trusted.append(known)
                    size += len(codes)
                if size >= PACKED:
                    found.append(counted(blocks, keys, trusted))
                    blocks, keys, trusted, size = [], [], [], 0
                    rows += len(found[-1])
                    if rows >= PACKED:
                        yield merged(found)
                        found, rows = [], 0
        if keys:
            found.append(counted(blocks, keys, trusted))
        if found:
            yield merged(found)

    schema = "key long, c1 int, c2 int, c3 int, c4 int, n long, trusted long"
    return (texts.select("text", "trusted").mapInPandas(run, schema).groupBy(*columns[:-2])
            .agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted")))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken from n-grams seen once, twice and more often."""
    n1, n2, n3, n4 = (max(1, n) for n in counts.agg(*[F.count_if(F.col("seen") == k) for k in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2)
    wanted = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return [min(max(d, 0.1), most) for d, most in zip(wanted, (0.95, 1.9, 2.85))]


def log_probabilities(ngrams: DataFrame) -> DataFrame:
    """``key`` and ``log``: natural log of the probability of each n-gram's last character.

    Interpolated modified Kneser-Ney: n-grams count how often they occur in trusted
    text, shorter ones how many different characters stand before them.
    """
    counts = [ngrams.where("trusted > 0").select(*SYMBOLS, F.col("trusted").alias("seen"))]
    wanted = [ngrams.select("key", *SYMBOLS)]
    for k in range(1, ORDER):
        counts.append(materialize(counts[-1].groupBy(*SYMBOLS[k:]).agg(F.count("*").alias("seen"))))
        wanted.append(wanted[-1].select(*SYMBOLS[k:]).distinct())
    lower = None
    for k in reversed(range(ORDER)):
        discounts, seen = _discounts(counts[k]), F.col("seen")
        taken = F.when(seen == 1, discounts[0]).when(seen == 2, discounts[1]).otherwise(discounts[2])
        # Whole numbers are added up, so the order of rows doesn't show.
        left = sum(F.count_if(test) * d for test, d in zip((seen == 1, seen == 2, seen > 2), discounts))
        totals = [F.sum("seen").alias("total"), left.alias("left")]
        rows = wanted[k].join(counts[k], SYMBOLS[k:], "left")
        context = SYMBOLS[k:-1]
        if context:
            rows = (rows.join(counts[k].groupBy(*context).agg(*totals), context, "left")
                    .join(lower, SYMBOLS[k + 1:]))
        else:
            total, left = counts[k].agg(*totals).first()
            rows = rows.select("*", F.lit(total).cast("long").alias("total"), F.lit(left).alias("left"),
                               F.lit(1 / (wanted[k].count() or 1)).alias("lower"))
        probability = (F.coalesce((seen - taken) / F.col("total"), F.lit(0.0))
                       + F.coalesce(F.col("left") / F.col("total"), F.lit(1.0)) * F.col("lower"))
        lower = rows.select(*wanted[k].columns, probability.alias("lower"))
        lower = materialize(lower) if k else lower
    return lower.select("key", F.ln("lower").alias("log"))


def pack(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Compress whole numbers; those bytes that are mostly zero lie together."""
    numbers = np.ascontiguousarray(numbers, kind)
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def packed_counts(docs: DataFrame, shards: int, parts: int) -> DataFrame:
    """The n-gram counts of all documents (``id``, ``text``), for each shard of the table.

    A row holds those of many documents: the keys of their n-grams in the shard,
    their ids, how many different n-grams each has there, and each n-gram's place
    among the keys and its count.
    """

    def rows(ids: list, keys: list, counts: list, part: int) -> pd.DataFrame:
        owner = np.repeat(np.arange(len(ids)), [len(k) for k in keys])
        places, different = pd.factorize(np.concatenate(keys))
        order = np.argsort(different)
        different, places = different[order], np.argsort(order)[places]
        counts, shard_of, out = np.concatenate(counts), different % shards, []
        for shard in np.unique(shard_of):
            held = shard_of == shard
            own = np.flatnonzero(held[places])
            place = (np.cumsum(held) - 1)[places[own]]
            out.append((shard, part, different[held].tobytes(), pack(np.diff(ids, prepend=0), "<i8"),
                        pack(np.bincount(owner[own], minlength=len(ids))),
                        pack(np.diff(place, prepend=0).astype("<i4").view("<u4")), pack(counts[own])))
        return pd.DataFrame(out, columns=["shard", "part", "keys", "ids", "sizes", "places", "counts"])

    def run(batches):
        from pyspark import TaskContext

        part, ids, keys, counts, size = TaskContext.get().partitionId(), [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                for _, codes in ngram_blocks(text):
                    found, n = np.unique(codes, return_counts=True)
                    ids.append(doc_id), keys.append(found), counts.append(n)
                    size += len(found)
                if size >= PACKED:
                    yield rows(ids, keys, counts, part % parts)
                    part, ids, keys, counts, size = part + 1, [], [], [], 0
        if ids:
            yield rows(ids, keys, counts, part % parts)

    return docs.select("id", "text").mapInPandas(
        run, "shard int, part int, keys binary, ids binary, sizes binary, places binary, counts binary")


def score(docs: DataFrame) -> DataFrame:
    """``id``, ``n_characters`` and ``perplexity`` (per character) of the documents (``id``,
    ``text``, ``trusted``) that have any text, by a model of the trusted ones; rows
    with one id are scored together."""
    ngrams = materialize(count_ngrams(docs))
    size, characters = ngrams.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = max(LEAST_SHARDS, -(-size // SHARD_NGRAMS))
    parts = -(-characters // (PART_CHARACTERS * shards)) or 1

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "known": [rows["key"].to_numpy().tobytes()],
                             "logs": [rows["log"].to_numpy(np.float32).tobytes()]})

    shard = F.pmod("key", F.lit(shards)).cast("int").alias("shard")
    table = materialize(log_probabilities(ngrams).select("*", shard).groupBy("shard")
                        .applyInPandas(packed, "shard int, known binary, logs binary"))
    table = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def partial(counted: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "log": [], "n": []}).astype({"id": "int64", "n": "int64"})]
        if len(counted):
            known, logs = np.frombuffer(given["known"].iloc[0], "<i8"), np.frombuffer(given["logs"].iloc[0], "<f4")
        for keys, ids, sizes, places, counts in zip(
                *(counted[c] for c in ("keys", "ids", "sizes", "places", "counts"))):
            own = logs[np.searchsorted(known, np.frombuffer(keys, "<i8"))].astype(np.float64)
            ids, counts = np.cumsum(unpack(ids, "<i8")), unpack(counts).astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), unpack(sizes))
            places = np.cumsum(unpack(places).view("<i4"), dtype=np.int64)
            found.append(pd.DataFrame({
                "id": ids, "log": np.bincount(owner, counts * own[places], len(ids)),
                "n": np.bincount(owner, counts, len(ids)).astype(np.int64)}))
        return pd.concat(found)

    key = ["shard", "part"]
    return (packed_counts(docs, shards, parts).groupBy(*key).cogroup(table.groupBy(*key))
            .applyInPandas(partial, "id long, log double, n long")
            .groupBy("id").agg(F.sum("n").alias("n_characters"),
                               # Rounded, so the order of the parts doesn't show.
                               F.exp(F.round(-F.sum("log") / F.sum("n"), LOG_DIGITS)).alias("perplexity")))


def _ranges(trusted: DataFrame, keys: list[str], tail: float, least_trusted: int,
            prefix: str) -> DataFrame:
    """The lowest and highest perplexity between the two tails of each group.

    Exact quantiles; rounded perplexities have a bounded number of values.
    """
    quantile = lambda share: F.expr(f"percentile_disc({share:f}) within group (order by perplexity)")
    return materialize(
        trusted.groupBy(*[F.col(k).alias(f"{prefix}_{k}") for k in keys])
        .agg(F.count("*").alias("trusted"),
             F.array(quantile(tail), quantile(1 - tail)).alias(prefix))
        .where(F.col("trusted") >= least_trusted).drop("trusted"))


def _id(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))


class QualityModel:
    """A language model of trusted documents with its ranges of perplexity.

    Trusted documents are those that ``labels`` (doc_id, quality, toxic) calls
    good and not toxic.  All of them train the model and set the ranges.  Short texts
    vary more, so each doubling of length, up to 4,096 characters, has a range of its own;
    where fewer than ``least_trusted`` trusted documents are of that length, the
    range of the whole language counts.  A language with fewer trusted documents
    than that is judged by those of all languages, of the same length if there
    are enough.  Only with fewer in all languages together is there no range, and
    every text is kept.  Empty and null texts are rejected.  Rows with one
    doc_id, or with none, are judged together.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, tail: float = TAIL,
                 least_trusted: int = LEAST_TRUSTED):
        trusted = materialize(labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
                              .select(F.col("doc_id").cast("long").alias("id")).distinct())
        # Only ids are sent out, so the texts stay where they are read.
        known = F.broadcast(trusted.select("id", F.lit(True).alias("known")))
        texts = (docs.select(_id(docs).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
                 .join(known, "id", "left").select("id", "text", F.coalesce("known", F.lit(False)).alias("trusted")))
        scores = score(texts)
        languages = docs.select(_id(docs).alias("id"), "lang").groupBy("id").agg(F.min("lang").alias("lang"))
        self.scored = materialize(languages.join(scores, "id", "left").select(
            "id", "lang", F.coalesce("n_characters", F.lit(0)).alias("n_characters"), "perplexity"))
        known = materialize(self.scored.where("perplexity is not null").join(trusted, "id", "left_semi")
                            .select("lang", self._length().alias("length"), "perplexity"))
        self.by_length = _ranges(known, ["lang", "length"], tail, least_trusted, "near")
        self.by_language = _ranges(known, ["lang"], tail, least_trusted, "wide")
        self.of_length = _ranges(known, ["length"], tail, least_trusted, "any")
        self.of_all = _ranges(known, [], tail, least_trusted, "all")

    @staticmethod
    def _length() -> Column:
        n_characters = F.greatest("n_characters", F.lit(1))
        return F.least(F.floor(F.log2(n_characters)).cast("int"), F.lit(LONGEST_CLASS))

    def judgements(self) -> DataFrame:
        """``doc_id``, ``lang``, ``n_characters``, ``perplexity``, ``lowest``, ``highest``
        and ``keep`` of each document."""
        allowed, perplexity = F.coalesce("near", "wide", "any", "all"), F.col("perplexity")
        keep = perplexity.isNotNull() & F.coalesce(perplexity.between(allowed[0], allowed[1]), F.lit(True))
        return (self.scored
                .join(self.by_length, F.col("lang").eqNullSafe(F.col("near_lang"))
                      & (self._length() == F.col("near_length")), "left")
                .join(self.by_language, F.col("lang").eqNullSafe(F.col("wide_lang")), "left")
                .join(F.broadcast(self.of_length), self._length() == F.col("any_length"), "left")
                .join(F.broadcast(self.of_all), F.lit(True), "left")
                .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "lang", "n_characters", "perplexity",
                        allowed[0].alias("lowest"), allowed[1].alias("highest"), keep.alias("keep")))

    def kept(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` to keep, with all their columns."""
        judged = self.judgements().where("not keep")
        rejected = materialize(judged.select(_id(judged).alias("rejected")))
        # Rejected documents grow with all documents, so both are dealt by id at any size.
        return docs.join(rejected.hint("shuffle_hash"), _id(docs) == rejected["rejected"], "left_anti")
