"""Dealing documents out to shards of equal bytes by a histogram sort.

Rows are ordered by a 63-bit key. The key boundaries that part the shards are found by
counting exact bytes between candidate boundaries, again and again in narrower ranges
around each target; then the documents are exchanged once, each straight to its place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import constant_array, stored

KEY_BITS = 63
#: Boundaries probed in the first round; also the steps in which a row's range is looked up.
FIRST_BITS = 12
#: Counts that come to the driver in one round at most, times the number of open boundaries.
PROBES = 1 << 18
#: Bytes besides the text that each document takes in a shard.
ROW_BYTES = 16


def order_key(id_col: str, text_col: str) -> Column:
    """Texts in hashed order, equal ones next to each other and those by hashed id."""
    high = F.shiftrightunsigned(F.xxhash64(text_col), 32)
    low = F.shiftrightunsigned(F.xxhash64(id_col), 32)
    return F.shiftleft(high.bitwiseAND(F.lit((1 << 31) - 1)), 32).bitwiseOR(low)


def splitters(keys: DataFrame, count: int, tolerance: float) -> list[int]:
    """The ``count - 1`` boundaries that cut ``keys`` (key, size) into ranges of equal size.

    A row belongs to the range after a boundary if its key isn't below it. Each boundary is
    off by ``tolerance`` times a range's size at most, or by half a row that can't be cut.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total or count < 2:
        return [0] * (count - 1)
    allowed = tolerance * total / count
    # Each open boundary: its target, the range of keys around it, and the bytes below that.
    open_at = {i: (total * (i + 1) / count, 0, 0) for i in range(count - 1)}
    found: dict[int, int] = {}
    shift = KEY_BITS
    while open_at:
        parents = sorted({prefix for _, prefix, _ in open_at.values()})
        step = min(shift, FIRST_BITS if shift == KEY_BITS else max(1, int(math.log2(max(2, PROBES / len(parents))))))
        around = keys if shift == KEY_BITS else keys.where(F.shiftright("key", shift).isin(parents))
        shift -= step
        counted: dict[int, list[tuple[int, int]]] = {}
        for probe, size in around.groupBy(F.shiftright("key", shift)).agg(F.sum("size")).collect():
            counted.setdefault(probe >> step, []).append((probe, size))
        for i, (target, prefix, below) in list(open_at.items()):
            for probe, size in sorted(counted[prefix]):
                if below + size >= target:
                    break
                below += size
            over = below + size - target
            if min(target - below, over) <= allowed or shift == 0:
                found[i] = (probe + (over < target - below)) << shift
                del open_at[i]
            else:
                open_at[i] = (target, probe, below)
    return [found[i] for i in range(count - 1)]


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.001,
          part_bytes: int = 1 << 27) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, from 0 without gaps).

    Shards take almost equal bytes: of the UTF-8 text, and 16 for each row. Equal texts stand
    together unless a boundary parts them, so many copies of one text don't burden one task.
    Shards above ``part_bytes`` are written by several tasks. A null text has no bytes;
    repeated rows stay; with fewer rows than shards some shards are empty. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES
    keys = stored(docs.select(order_key(id_col, text_col).alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, math.ceil(total / shards / part_bytes))
    cuts = splitters(keys, shards * parts, tolerance)
    # Cuts below each of the first round's ranges, so that a row is compared with few of them.
    steps, below = [], 0
    for start in range(1 << FIRST_BITS):
        while below < len(cuts) and cuts[below] < start << (KEY_BITS - FIRST_BITS):
            below += 1
        steps.append(below)
    steps.append(len(cuts))

    def part_of(key: Column) -> Column:
        if not cuts:
            return F.lit(0)
        at = F.shiftright(key, KEY_BITS - FIRST_BITS).cast("int")
        first, last = (F.get(constant_array(steps, "int"), at + i) for i in (0, 1))
        near = F.slice(constant_array(cuts, "bigint"), first + 1, last - first)
        return first + F.size(F.filter(near, lambda cut: cut <= key))

    rows = {r[0]: r[1] for r in keys.groupBy(part_of(F.col("key"))).count().collect()}
    before = [sum(rows.get(j, 0) for j in range(i - i % parts, i)) for i in range(shards * parts)]
    placed = docs.select(*(c for c in docs.columns if c not in ("shard", "slot")), order_key(id_col, text_col).alias("__key"))
    placed = placed.withColumn("__part", part_of(F.col("__key")))
    place = F.row_number().over(Window.partitionBy("__part").orderBy("__key", id_col)) - 1
    return placed.withColumn("slot", F.get(constant_array(before, "bigint"), F.col("__part")) + place).withColumn(
        "shard", F.floor(F.col("__part") / parts).cast("int")).drop("__key", "__part")
