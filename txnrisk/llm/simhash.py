"""64-bit SimHash fingerprints (Charikar, 2002) and a multi-index Hamming search (Norouzi et al., 2012), in SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from txnrisk.llm.frames import MaterializedTable

# More features would make the generated Java method too long for the JVM to compile.
MAX_FEATURES = 39

_BLOCKS, _BLOCK_BITS = 4, 16


def with_simhash(rows: DataFrame, features: Column) -> DataFrame:
    """Add ``simhash``: each bit is the majority of that bit in ``features``, an odd number of 64-bit hashes.

    All 64 votes are counted at once by adders made of bitwise operations, so the work stays in generated code.
    Arrays shorter than ``MAX_FEATURES`` are padded with all-zero and all-one words in turn, whose votes cancel.
    """
    kept = rows.columns
    names = (f"_bits{number}" for number in count())
    top = MAX_FEATURES.bit_length() - 1
    # With this head start, a count reaches the bit of weight 2 ** top exactly when it is a majority.
    head_start = 2**top - (MAX_FEATURES + 1) // 2
    by_weight = defaultdict(
        list, {weight: ["-1L"] for weight in range(top) if head_start >> weight & 1}
    )
    by_weight[0] += [
        f"coalesce(get(_features, {place}), {-(place % 2)}L)"
        for place in range(MAX_FEATURES)
    ]
    rows = rows.withColumn("_features", features)
    while any(len(by_weight[weight]) > 1 for weight in range(top)):
        named = {
            weight: [(next(names), term) for term in terms]
            for weight, terms in by_weight.items()
        }
        rows = rows.selectExpr(
            *kept,
            *(f"{term} AS {name}" for terms in named.values() for name, term in terms),
        )
        by_weight = _apply_adder_layer(
            {weight: [name for name, _ in terms] for weight, terms in named.items()},
            top,
        )
    return rows.selectExpr(*kept, f"{' | '.join(by_weight[top])} AS simhash")


def _apply_adder_layer(
    by_weight: dict[int, list[str]], top: int
) -> dict[int, list[str]]:
    """One layer of adders: three terms of a weight, or the last two, become a sum and a carry of twice the weight."""
    added = defaultdict(list)
    lowest_open = min(weight for weight, terms in by_weight.items() if len(terms) > 1)
    for weight, terms in sorted(by_weight.items()):
        if weight == lowest_open and len(terms) == 2:
            terms = [*terms, "0L"]
        while weight < top and len(terms) >= 3:
            a, b, c, *terms = terms
            added[weight].append(f"({a} ^ {b} ^ {c})")
            added[weight + 1].append(f"({a} & {b} | ({a} ^ {b}) & {c})")
        added[weight] += terms
    return added


def join_within_hamming_radius(
    probes: DataFrame, targets: DataFrame, radius: int, max_entries: int = 4_000_000
) -> DataFrame:
    """The rows of ``probes`` beside each ``target`` fingerprint that differs in ``radius`` bits at most.

    Both tables have a ``simhash`` and a small integer ``size``, which must be equal too. A pair may come more than
    once. Fingerprints this close differ by at most radius / 4 bits in one of their four blocks, so the index lists
    each target under all those variants of its blocks and misses none. It is broadcast in parts of about
    ``max_entries`` entries, with one pass over the probes for each part, so the probes are never shuffled.
    """
    flips = [
        sum(1 << bit for bit in bits)
        for distance in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), distance)
    ]
    distinct = MaterializedTable.store(targets.select("simhash", "size").distinct())
    parts = max(1, math.ceil(distinct.count * _BLOCKS * len(flips) / max_entries))
    entries = distinct.rows.select("simhash", _explode_block_keys()).select(
        "simhash", "key", explode(lit(flips))
    )
    keyed = probes.select("*", _explode_block_keys())

    def search(part: int) -> DataFrame:
        own = entries.filter(pmod(xxhash64("simhash"), lit(parts)) == part)
        index = own.groupBy(expr("key ^ col").alias("key")).agg(
            collect_list("simhash").alias("targets")
        )
        met = keyed.join(broadcast(index), "key").select(
            *probes.columns, explode("targets").alias("target")
        )
        return met.filter(bit_count(expr("simhash ^ target")) <= radius)

    return reduce(DataFrame.union, map(search, range(parts)))


def _explode_block_keys() -> Column:
    """A row for each block of the fingerprint, whose ``key`` holds the size, the block's number and its bits."""
    keys = (
        shiftleft((col("size") * _BLOCKS + block).cast("long"), _BLOCK_BITS).bitwiseOR(
            shiftright("simhash", block * _BLOCK_BITS).bitwiseAND(2**_BLOCK_BITS - 1)
        )
        for block in range(_BLOCKS)
    )
    return explode(array(*keys)).alias("key")
