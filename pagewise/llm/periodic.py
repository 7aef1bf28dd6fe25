"""Find stretches of words that repeat with a fixed period, and cut the repeats.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, at least twice as long as its smallest period, and not to be
extended on either side.  All runs of a text are found without comparing every
distance:

* Periods under 16 are looked for one by one.
* For periods from 4t to 8t (t = 4, 8, 16, ...) a synchronising set is chosen:
  positions whose hash of t words is the least within t places on one side.
  The choice depends on the next 2t words only, so it falls on the same places
  in every repeat.  Chosen positions with equal context propose their distance
  as a period.
* Stretches whose own period is at most t / 3 are left out of the choice, as
  they would be chosen everywhere.  They are runs found before.  A longer period
  that lies wholly within such a stretch needs a second stretch of the same words
  that begins where the first one ends; such neighbours propose it.

Every proposal is then checked on the words themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 12
FIRST_SCALE = 4
NEVER = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A random-looking number for each number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers."""
    return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + after)


def _repeats(words: np.ndarray, width: int) -> bool:
    """Whether any ``width`` consecutive words occur twice."""
    windows, wide = _mixed(words.astype(np.uint64)), 1
    while 2 * wide <= width:
        windows, wide = _joined(windows[:-wide], windows[wide:]), 2 * wide
    if width > wide:
        windows = _joined(windows[:wide - width], windows[width - wide:])
    windows.sort()
    return bool((windows[1:] == windows[:-1]).any())


def _stretches(words: np.ndarray, period: int, at: np.ndarray | None = None) -> np.ndarray:
    """(start, length, period) of the longest stretches with this period, two
    periods long or more; only those around the positions ``at``, if given."""
    same = np.concatenate(([False], words[period:] == words[:-period], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2]
    if at is not None:
        around = np.unique(np.searchsorted(starts, at, side="right") - 1)
        starts, ends = starts[around[around >= 0]], ends[around[around >= 0]]
    long = ends - starts >= period
    starts, lengths = starts[long], (ends - starts)[long] + period
    return np.stack([starts, lengths, np.full(len(starts), period)], axis=1)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch, with its smallest period, by start."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _synchronising_positions(windows: np.ndarray, t: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose window of t words hashes lowest among the next t or the last t."""
    values = windows.copy()
    periodic = runs[(3 * runs[:, 2] <= t) & (runs[:, 1] >= t)]
    if len(periodic):
        marks = (np.bincount(periodic[:, 0], minlength=len(values) + 1)
                 - np.bincount(periodic[:, 0] + periodic[:, 1] - t + 1, minlength=len(values) + 1))
        values[np.cumsum(marks)[:len(values)] > 0] = NEVER
    least, width = values, 1
    while width < t:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], values[t:])
    return np.flatnonzero(((least == values[:-t]) | (least == values[t:])) & (least != NEVER))


def _context_proposals(places: np.ndarray, contexts: np.ndarray, t: int) -> tuple[list, bool]:
    """(position, period) of places with equal context, and whether any are equal at all."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    proposals, apart = [], 1
    equal = contexts[1:] == contexts[:-1]
    found = bool(equal.any())
    while equal.any():
        distance = places[apart:] - places[:-apart]
        equal &= distance < 8 * t
        near = equal & (distance >= 4 * t)
        proposals.append(np.stack([places[:-apart][near], distance[near]], axis=1))
        apart += 1
        equal = equal[:-1] & (contexts[apart:] == contexts[:-apart])
    return proposals, found


def _neighbour_proposals(words: np.ndarray, runs: np.ndarray, t: int) -> list:
    """(position, period) where two stretches of the same repeated words meet."""
    proposals = []
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = (runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 0] + runs[:-1, 1])
    for (a, a_length, q), (b, b_length, _) in zip(runs[:-1][meet], runs[1:][meet]):
        for shift in np.flatnonzero(words[a:a + q] == words[b]):
            if np.array_equal(words[a + shift:a + shift + q], words[b:b + q]):
                first = 4 * t + (b - a - shift - 4 * t) % q
                periods = np.arange(first, min(8 * t, a_length + 1, b_length + 1), q)
                proposals.append(np.stack([np.full(len(periods), b - 1), periods], axis=1))
    return proposals


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All runs of ``words`` (numbers), as rows of start, length and smallest
    period, sorted by start, then period."""
    n = len(words)
    # A run repeats at least half of its words.
    if n < shortest or not _repeats(words, shortest // 2):
        return np.empty((0, 3), np.int64)
    runs = np.concatenate([np.empty((0, 3), np.int64)]
                          + [_stretches(words, p) for p in range(1, min(4 * FIRST_SCALE, n // 2 + 1))])
    runs = _smallest_periods(runs)
    t, windows = 1, _mixed(words.astype(np.uint64))
    while 8 * t <= n:
        contexts = _joined(windows[:-t], windows[t:])
        if t >= FIRST_SCALE:
            places = _synchronising_positions(windows, t, runs)
            proposals, repeated = _context_proposals(places, contexts[places], t)
            stretches = runs[(3 * runs[:, 2] <= t) & (runs[:, 1] >= 4 * t)]
            if not repeated and len(stretches) < 2:
                # Longer repeats would repeat these contexts too.
                break
            proposals = np.concatenate(
                [np.empty((0, 2), np.int64), *proposals, *_neighbour_proposals(words, stretches, t)])
            found = [_stretches(words, p, proposals[proposals[:, 1] == p, 0]) for p in np.unique(proposals[:, 1])]
            runs = _smallest_periods(np.concatenate([runs, *found]))
        t, windows = 2 * t, contexts
    runs = runs[runs[:, 1] >= shortest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without the repeats: what follows the first
    period of any run."""
    if len(runs):
        marks = (np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1)
                 - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1))
        words = [words[i] for i in np.flatnonzero(np.cumsum(marks)[:len(words)] == 0)]
    return b" ".join(words)


def collapse_repeats(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (array of start, length, period) and the
    text without repeats, ``collapsed``, for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    split at ASCII white space and numbered from 0.  A null text counts as empty
    and gives no runs and an empty text.  Repeated rows are treated each.
    """

    def run(batches):
        for batch in batches:
            texts, found, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = text.split()
                numbers = pd.factorize(np.array(words, dtype=object))[0] if words else np.empty(0, np.int64)
                runs = periodic_runs(numbers, shortest)
                texts.append(collapsed(words, runs))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
                counts.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, RUNS),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
