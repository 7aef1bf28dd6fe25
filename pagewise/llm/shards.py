"""Spread groups of rows that must stay together over shards of equal size.

Groups are packed by best-fit-decreasing: sorted by size, each enters the open
shard in which it leaves the least room, found in a balanced tree.  The capacity
is the smallest, by bisection, for which the wanted number of shards is enough.

Groups of one size can stand for each other, so the packing needs no more than
the number of groups of each size.  It says how many of them, counted from which
place, go to which shard; every group then finds its shard by its place among the
groups of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pagewise.operators.training import seeded_rank
from pagewise.session import materialize

ROWS_PER_RANGE = 20_000
PRECISION = 10_000


class RoomTree:
    """A balanced search tree (treap) of (room left, shard)."""

    def __init__(self):
        self.root, self.state = None, 1

    def _priority(self) -> int:
        self.state = self.state * 6364136223846793005 + 1442695040888963407 & (1 << 64) - 1
        return self.state >> 20

    def _split(self, node, key):
        """Trees of the keys under ``key`` and of the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._join(a[3], b)
            return a
        b[2] = self._join(a, b[2])
        return b

    def add(self, room: int, shard: int) -> None:
        under, over = self._split(self.root, (room, shard))
        self.root = self._join(self._join(under, [(room, shard), self._priority(), None, None]), over)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least (room, shard) with room for ``size``."""
        under, fitting = self._split(self.root, (size, -1))
        if fitting is None:
            self.root = under
            return None
        least = fitting
        while least[2] is not None:
            least = least[2]
        _, rest = self._split(fitting, (least[0][0], least[0][1] + 1))
        self.root = self._join(under, rest)
        return least[0]


def best_fit_decreasing(sizes: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Rows of (size, first, count, shard) for ``sizes``, the number of items of each size.

    They say that ``count`` items of that size, from place ``first`` on, are in the
    shard.  An item over the capacity gets a shard alone.
    """
    open_shards, placed, shards = RoomTree(), [], 0
    for size, items in sorted(sizes.items(), reverse=True):
        first = 0
        while first < items:
            room, shard = open_shards.take_tightest(size) or (capacity, shards)
            shards = max(shards, shard + 1)
            # With less room than before, the shard stays the tightest for the next item.
            count = min(items - first, max(1, room // size) if size else items)
            placed.append((size, first, count, shard))
            first += count
            if room > count * size:
                open_shards.add(room - count * size, shard)
    return placed


def even_shards(sizes: dict[int, int], shard_count: int) -> list[tuple[int, int, int, int]]:
    """The packing for the least capacity that needs ``shard_count`` shards."""
    rest, shards_left, largest = sum(s * n for s, n in sizes.items()), shard_count, 0
    descending = (s for s, n in sorted(sizes.items(), reverse=True) for _ in range(min(n, shard_count)))
    for largest in descending:
        if shards_left == 1 or largest * shards_left < rest:
            break
        rest, shards_left = rest - largest, shards_left - 1  # it fills a shard alone
    low = -(-rest // shards_left)
    high = low + largest
    best = best_fit_decreasing(sizes, high)
    while high - low > low // PRECISION:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max((shard for *_, shard in tried), default=0) < shard_count:
            high, best = middle, tried
        else:
            low = middle + 1
    return best


def assign_shards(rows: DataFrame, shard_count: int) -> DataFrame:
    """``rows`` (``id``, ``group``, ``size``, others) with ``shard`` and ``slot``.

    Rows with one ``group`` share a shard; a null group is a group.  Shards have
    nearly equal sums of ``size``, except where one group is larger than that.
    ``slot`` numbers the rows of a shard from 0, in no set order; it is made of
    counts per range of rows, so that no task sorts a whole shard.  Columns of the
    names ``shard`` and ``slot`` are replaced.
    """
    # The caller's columns travel in one, so their names can't clash with those below.
    rows = rows.select("id", "group", F.coalesce("size", F.lit(0)).alias("size"),
                       F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"))
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    # One row for each size that occurs.
    counts = groups.groupBy("size").agg(F.count("*").alias("groups"), F.sum("n").alias("n")).collect()
    packing = even_shards({r["size"]: r["groups"] for r in counts}, shard_count)
    placed = rows.sparkSession.createDataFrame(packing, "size long, first long, count long, shard int")
    place = F.col("place")
    of_group = (seeded_rank(groups.select("group", "size"), partition_cols=("size",), out_col="place")
                .join(placed, "size").where((place >= F.col("first")) & (place < F.col("first") + F.col("count")))
                .select(F.col("group").alias("of_group"), "shard"))
    ranges = max(1, sum(r["n"] for r in counts) // shard_count // ROWS_PER_RANGE)
    dealt = materialize(
        rows.join(of_group, F.col("group").eqNullSafe(F.col("of_group")))
        .select("id", "row", "shard", F.pmod(F.xxhash64("id"), F.lit(8 * ranges)).alias("range")))
    earlier = W.partitionBy("shard").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    before = dealt.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(W.partitionBy("shard", "range").orderBy("id")) - 1
    return (dealt.withColumn("within", within).join(before, ["shard", "range"])
            .select("row.*", "shard", (F.col("before") + F.col("within")).alias("slot")))
