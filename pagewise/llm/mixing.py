"""Mix sources to target weights by temperature.

A source with token share p gets the weight p^a / sum(p^a).  With the exponent
a = 1 sources keep their shares, with a = 0 all weigh the same.  The exponent
is the smallest one, found by bisection, for which no source is repeated more
than ``max_epochs`` times as often as the least repeated one and the weights
have at most the target entropy.

The weights are realised without losing a document: the source that the
weights hold down most is read once, all others as often as their weight asks.
Each reading of a source (epoch) is a new random permutation of its documents,
and the last one stops when the source's token budget is spent.  The mix comes
in blocks of about equal token counts; each block holds every source by its
weight, so a training run that stops early has seen the target mix as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pagewise.session import materialize

MAX_EPOCHS = 2.0
BLOCK_TOKENS = 1_000_000
PASSES, CUTS = 6, 16
DOCS_PER_RANGE = 2000


def word_count(text: Column) -> Column:
    """Tokens of a text, estimated as its words; at least 1."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, max_epochs: float = MAX_EPOCHS,
                  target_entropy: float = math.inf) -> float:
    """The smallest exponent from 0 to 1 that meets both limits (1 if none does).

    ``sources`` has one row per source with its ``tokens``.  Every pass
    evaluates 16 exponents in one aggregation, so the sources stay in Spark.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    log_share = F.log(F.col("tokens") / F.lit(float(total)))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / CUTS for k in range(CUTS)]
        sums = sources.agg(
            F.max(log_share).alias("most"), F.min(log_share).alias("least"),
            *[F.sum(F.exp(a * log_share)).alias(f"s{k}") for k, a in enumerate(tried)],
            *[F.sum(F.exp(a * log_share) * a * log_share).alias(f"t{k}") for k, a in enumerate(tried)],
        ).first()

        def fits(k: int) -> bool:
            entropy = math.log(sums[f"s{k}"]) - sums[f"t{k}"] / sums[f"s{k}"]
            repeats = (1 - tried[k]) * (sums["most"] - sums["least"])
            return entropy <= target_entropy and repeats <= math.log(max_epochs) + 1e-9

        first = next((k for k in range(CUTS) if fits(k)), CUTS)
        if first == 0:
            return low
        low, high = tried[first - 1], tried[first] if first < CUTS else high
    return high


def source_weights(docs: DataFrame, max_epochs: float = MAX_EPOCHS,
                   target_entropy: float = math.inf) -> DataFrame:
    """``source``, ``documents``, ``tokens``, ``weight`` and ``epochs`` (1 or more).

    ``docs`` has ``source`` and ``tokens``; a null source is a source.
    """
    sources = materialize(docs.groupBy("source").agg(F.count("*").alias("documents"),
                                                     F.sum("tokens").alias("tokens")))
    exponent = find_exponent(sources, max_epochs, target_entropy)
    power = F.exp(exponent * F.log(F.col("tokens").cast("double")))
    sums = sources.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    return sources.select("source", "documents", "tokens", (power / F.lit(sums[0])).alias("weight"),
                          F.greatest(power * F.lit(sums[1]) / F.col("tokens"), F.lit(1.0)).alias("epochs"))


def _place(seed: int, epoch: Column, doc_id: Column, ranges: Column) -> Column:
    """Where a document stands in the permutation of an epoch: range, then place."""
    place = F.xxhash64(F.lit(seed), epoch, doc_id)
    return F.struct(F.pmod(F.shiftright(place, 20), ranges).alias("range"), place.alias("place"),
                    doc_id.alias("doc_id"))


class Mix:
    """The plan by which documents (doc_id, source, text) are read.

    Rows that repeat a doc_id are planned once.  Running totals over a source
    are sums of ranges plus a total within each range, so that one task never
    holds a whole source.
    """

    def __init__(self, docs: DataFrame, max_epochs: float = MAX_EPOCHS, target_entropy: float = math.inf,
                 block_tokens: int = BLOCK_TOKENS, seed: int = 0):
        self.seed = seed
        rows = materialize(
            docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("tokens"))
            .groupBy("doc_id").agg(F.min(F.struct("source", "tokens")).alias("d"))
            .select("doc_id", "d.source", "d.tokens"))
        weights = materialize(source_weights(rows, max_epochs, target_entropy))
        blocks = weights.agg(F.ceil(F.sum(F.col("epochs") * F.col("tokens")) / block_tokens)).first()[0] or 1
        self.sources = weights.select(
            F.col("source").alias("name"), F.col("tokens").alias("source_tokens"), "weight", "epochs",
            F.ceil(F.col("documents") / DOCS_PER_RANGE).alias("ranges"),
            F.ceil(F.col("epochs") - 1e-9).cast("int").alias("readings"))
        reads = materialize(
            rows.join(self.sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("readings") - 1)))
            .withColumn("place", _place(seed, F.col("epoch"), F.col("doc_id"), F.col("ranges")))
            .withColumn("range", F.col("place.range")).drop("name", "ranges"))

        earlier = W.partitionBy("source", "epoch").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
        before = (reads.groupBy("source", "epoch", "range").agg(F.sum("tokens").alias("in_range"))
                  .select(F.col("source").alias("name"), F.col("epoch").alias("in_epoch"),
                          F.col("range").alias("of_range"),
                          F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before")))
        so_far = (W.partitionBy("source", "epoch", "range").orderBy("place")
                  .rowsBetween(W.unboundedPreceding, 0))
        same = (F.col("source").eqNullSafe(F.col("name")) & (F.col("epoch") == F.col("in_epoch"))
                & (F.col("range") == F.col("of_range")))
        start = F.col("epoch") * F.col("source_tokens") + F.col("before") + F.col("within")
        budget = F.col("epochs") * F.col("source_tokens")
        self.reads = materialize(
            reads.withColumn("within", F.sum("tokens").over(so_far) - F.col("tokens")).join(before, same)
            .withColumn("start", start).where((F.col("epoch") == 0) | (F.col("start") < budget))
            .withColumn("block", F.least(F.floor(F.col("start") / budget * blocks), F.lit(blocks - 1)))
            .select("doc_id", "source", "tokens", "weight", "epoch", "block", "place", "readings"))

    def plan(self) -> DataFrame:
        """One row for each time that a document is read: ``doc_id``, ``source``,
        ``tokens``, ``weight`` (of the source), ``epoch`` and ``block`` (from 0)."""
        return self.reads.drop("place", "readings")

    def mixed(self, docs: DataFrame) -> DataFrame:
        """``docs`` with each row as often as the plan reads it; all columns stay.

        A source's last epoch ends at one place of its permutation, so each row
        can tell by itself how often it is read and no text is shuffled.
        """
        ends = materialize(self.reads.where(F.col("epoch") == F.col("readings") - 1)
                           .groupBy("source").agg(F.max("place").alias("end"))
                           .join(self.sources, F.col("source").eqNullSafe(F.col("name")))
                           .select("name", "ranges", "readings", "end"))
        place = _place(self.seed, F.col("readings") - 1, F.col("row.doc_id").cast("long"), F.col("ranges"))
        times = F.col("readings") - F.when(place <= F.col("end"), 0).otherwise(1)
        return (docs.select(F.struct(*docs.columns).alias("row"))
                .join(ends, F.col("row.source").eqNullSafe(F.col("name")))
                .select("row", F.explode(F.array_repeat(F.lit(1), times)).alias("again"))
                .select("row.*"))
