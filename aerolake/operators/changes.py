"""What differs between two builds of a table, and bringing a copy up to date with it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(keys: Sequence[str], prefix: str) -> Column:
    """Equal keys, NULL being equal to NULL; one side's keys carry the prefix."""
    return reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(prefix + key)) for key in keys])


def _prefixed(rows: DataFrame, keys: Sequence[str], prefix: str, *others: str) -> DataFrame:
    return rows.select(*[F.col(key).alias(prefix + key) for key in keys], *others)


def _differing_parts(old: DataFrame, new: DataFrame, parts: Sequence[str], cells: Sequence[str]) -> DataFrame:
    """The values of ``parts`` whose rows are not the same in both builds.

    Two 64-bit hashes of every row are combined per part. Hashing skips NULLs, so their places are hashed too.
    """
    nulls = F.array(*[F.col(name).isNull() for name in cells])
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), nulls, *cells)).alias(f"_digest{seed}") for seed in (1, 2)]
    sums = [build.groupBy(*parts).agg(F.count("*").alias("_rows"), *digest) for build in (old, new)]
    both = sums[0].union(sums[1])
    return both.groupBy(*both.columns).agg(F.count("*").alias("_builds")).where("_builds = 1").select(*parts).distinct()


def table_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], ignored: Sequence[str] = (), parts: Sequence[str] = ()
) -> DataFrame:
    """One row per key that was added, removed or changed from ``old`` to ``new``.

    Both builds have the same columns and one row per key, NULL being a key like any other.
    ``changed_columns`` names the columns that differ, in table order; those ``ignored`` don't
    count. ``old`` and ``new`` hold all columns but the keys, and are NULL where the
    row is missing. Where ``parts`` names some of the keys, such as year and month, only
    parts that differ are compared row by row.
    """
    values = [name for name in new.columns if name not in keys]
    compared = [name for name in values if name not in ignored]
    if parts:
        # A list of parts is short; without the broadcast, large builds would be shuffled whole to meet it.
        differing = F.broadcast(_prefixed(_differing_parts(old, new, parts, [*keys, *compared]), parts, "_"))
        old, new = (build.join(differing, _same(parts, "_"), "left_semi") for build in (old, new))
    before = _prefixed(old.select(*keys, F.struct(*values).alias("old")), keys, "_", "old")
    after = new.select(*keys, F.struct(*values).alias("new"))
    joined = after.join(before, _same(keys, "_"), "full_outer")
    has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    differs = [F.when(has_old & has_new & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]
    change = F.when(~has_old, "added").when(~has_new, "removed").otherwise("changed")
    found = joined.select(
        *[F.when(has_new, F.col(key)).otherwise(F.col("_" + key)).alias(key) for key in keys],
        change.alias("change"), F.array_compact(F.array(*differs)).alias("changed_columns"), "old", "new",
    )
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The new build, from the old one and what ``table_changes`` found between them."""
    kept = old.join(_prefixed(changes, keys, "_"), _same(keys, "_"), "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").select(*keys, "new.*"))
