"""A uniform random shuffle into shards of exactly equal size.

This follows Gustedt, "Efficient Sampling of Random Permutations" (2008). How many rows each
partition sends to each shard in a uniform shuffle is a hypergeometric matrix, which can be drawn
from the partitions' sizes alone. Each partition permutes its rows and deals them out by those
counts, and each shard permutes what it receives. Rows meet built-in functions only.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from martsmith.llm.bisecting import with_bucket
from martsmith.llm.texts import repartition_round_robin, with_position_hash

_PROBABILITY_EPSILON = 1e-17

# A partition with this many times its even share of the rows holds a hot key.
_SKEW_FACTOR = 4


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    seed: int = 0,
    max_cells: int = 500_000,
) -> DataFrame:
    """Add ``shard``, from 0, and the ``slot`` in it, gapless from 0, to every row.

    The shards' row counts are at most one apart. Null and repeated keys and rows all get slots of
    their own. Columns that are named ``shard`` or ``slot`` already are replaced.

    ``key`` spreads the rows over the partitions, and the result depends only on the rows and the
    ``seed``. If one key is so frequent that it crowds a partition, rows are spread by their place
    in the input instead, and the result depends on that too.

    Only the matrix is held outside the executors, and ``max_cells`` bounds it by limiting the
    number of partitions. A shard is permuted in slices, so no task holds a whole one.
    """
    if not 1 <= shards <= max_cells:
        raise ValueError(f"shards must be from 1 to {max_cells}")
    partitions = max(1, min(math.isqrt(rows.count()), max_cells // shards))
    slices = math.ceil(partitions / shards)
    keyed, sizes = assign_balanced_partitions(rows, key, partitions, seed)
    matrix = sample_communication_matrix(sizes, shards, seed)
    listed = lit(json.dumps([list(accumulate(counts)) for counts in matrix]))
    cuts = rows.sparkSession.range(1).select(
        posexplode(from_json(listed, "array<array<long>>")).alias("partition", "cuts")
    )

    def deal(ordered: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy("partition").orderBy("order")) - 1
        ranked = repartition_round_robin(ordered, "partition", partitions).withColumn(
            "rank", rank
        )
        ranked = ranked.join(broadcast(cuts), "partition")
        dealt = with_bucket(ranked, "shard", col("rank"), col("cuts"), shards)
        within_shard = pmod(
            _hash(seed, "slice", "partition", "rank"), lit(slices)
        ).cast("int")
        return dealt.drop("cuts").withColumns(
            {
                "slice": col("shard") * slices + within_shard,
                "order": _hash(seed, "second", "partition", "rank"),
            }
        )

    # Where a rank goes does not depend on the row that has it, so the keys suffice to size slices.
    filled = deal(keyed.select("partition", lit(0).alias("order"))).groupBy(
        "shard", "slice"
    )
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - col(
        "count"
    )
    first_slots = filled.count().select("slice", before.alias("first_slot"))

    place = row_number().over(
        Window.partitionBy("slice").orderBy("order", "partition", "rank")
    )
    placed = repartition_round_robin(deal(keyed), "slice", shards * slices).withColumn(
        "place", place - 1
    )
    slot = col("first_slot") + col("place")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    located = placed.join(broadcast(first_slots), "slice")
    return located.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder per shard, without another shuffle. Each file is in ascending slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def assign_balanced_partitions(
    rows: DataFrame, key: str, partitions: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Each ``row`` with its ``partition`` and a random ``order`` in it; and their row counts."""

    def spread(ordered: DataFrame, by: Column) -> tuple[DataFrame, list[int]]:
        partition = pmod(_hash(seed, "partition", by), lit(partitions)).cast("int")
        keyed = ordered.withColumn("partition", partition)
        sizes = dict(keyed.groupBy("partition").count().collect())
        return keyed, [sizes.get(number, 0) for number in range(partitions)]

    # Ordering by the whole row keeps rows with one key in the same order when a task is repeated.
    hashable = [
        to_json(_quoted_column(name)) if "map<" in kind else _quoted_column(name)
        for name, kind in rows.dtypes
    ]
    order = _hash(seed, "first", *hashable)
    ordered = rows.select(order.alias("order"), struct("*").alias("row"))
    keyed, sizes = spread(ordered, col("row")[key])
    if max(sizes) * partitions <= _SKEW_FACTOR * sum(sizes):
        return keyed, sizes
    return spread(with_position_hash(ordered, "order", seed), col("order"))


def sample_communication_matrix(
    sizes: Sequence[int], shards: int, seed: int
) -> list[list[int]]:
    """How many rows each partition sends to each shard, as a uniform shuffle would have it."""
    generator = random.Random(seed)
    even, spare = divmod(sum(sizes), shards)
    room = [even + (shard < spare) for shard in range(shards)]
    matrix = []
    for unsent in sizes:
        later_room, counts = sum(room), []
        for shard in range(shards):
            later_room -= room[shard]
            counts.append(
                sample_hypergeometric(generator, room[shard], later_room, unsent)
            )
            room[shard] -= counts[-1]
            unsent -= counts[-1]
        matrix.append(counts)
    return matrix


def sample_hypergeometric(
    generator: random.Random, good: int, bad: int, draws: int
) -> int:
    """How many of ``draws`` items, taken without replacement, are good.

    Probabilities are built outwards from the mode by their ratios until they vanish, so there are
    no factorials to lose precision in, however many billions of items there are.
    """

    def ratio(count: int) -> float:
        """The probability of ``count + 1`` over that of ``count``."""
        return (
            (good - count) * (draws - count) / ((count + 1) * (bad - draws + count + 1))
        )

    low = high = (draws + 1) * (good + 1) // (good + bad + 2)
    weights = {low: 1.0}
    while high < min(draws, good) and weights[high] > _PROBABILITY_EPSILON:
        weights[high + 1] = weights[high] * ratio(high)
        high += 1
    while low > max(0, draws - bad) and weights[low] > _PROBABILITY_EPSILON:
        weights[low - 1] = weights[low] / ratio(low - 1)
        low -= 1
    return generator.choices(list(weights), list(weights.values()))[0]


def _hash(seed: int, purpose: str, *columns: Column | str) -> Column:
    return xxhash64(lit(f"{seed} {purpose}"), *columns)


def _quoted_column(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))
