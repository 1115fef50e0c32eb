"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source size`` times. The
whole part of that number is certain; the fractions are rounded against each
other: one document's chance rises while another's falls by as many words,
until one of the two is decided. The words taken from a source thereby stay at
its target up to a part of one document. Documents are rounded in groups, and
the one left undecided in each group meets those of other groups, level by
level, until one per source is left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.staging import staged
from aerolake.operators.ranking import global_rank

#: Documents rounded together, and undecided ones that meet on the next level.
GROUP = 4096
_SLACK = 1e-9


def targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row (``source``, ``source_size``) each.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the total size by them. No target exceeds ``most`` times the
    source's size; what is cut off is shared again among the others.
    """
    ranked = staged(global_rank(sizes, [F.asc_nulls_last("source")], 8, "place"), "ranked_sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    ranked = ranked.select("source", "source_size", weight.alias("weight"))
    share = total = float(ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0])
    full = F.col("source_size") * F.lit(float(most))
    capped, unit = -1, 0.0
    while share > 0:
        at_limit = full <= F.lit(unit) * F.col("weight")
        count, held, free = ranked.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, full)), F.sum(F.when(~at_limit, F.col("weight")))
        ).first()
        if count == capped or not free:
            break
        capped, share = count, total - (held or 0.0)
        unit = share / free
    return ranked.select("source", "source_size", F.least(full, F.lit(unit) * F.col("weight")).alias("target"))


def _round(group: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Decide all but at most one of the group's chances; see the module's text."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
    chance, size = group["chance"].tolist(), group["size"].tolist()
    draws = np.random.default_rng(seed).random(len(group)).tolist()
    held = -1
    for k, draw in enumerate(draws):
        if not _SLACK < chance[k] < 1 - _SLACK:
            chance[k] = float(round(chance[k]))
            continue
        if held < 0:
            held = k
            continue
        # Words move from one document to the other, either way, as far as both allow.
        up = min((1 - chance[held]) * size[held], chance[k] * size[k])
        down = min(chance[held] * size[held], (1 - chance[k]) * size[k])
        moved = up if draw * (up + down) < down else -down
        chance[held] += moved / size[held]
        chance[k] -= moved / size[k]
        open_held, open_k = (_SLACK < c < 1 - _SLACK for c in (chance[held], chance[k]))
        for i, still in ((held, open_held), (k, open_k)):
            if not still:
                chance[i] = float(round(chance[i]))
        held = held if open_held else k if open_k else -1
    return group.assign(chance=chance)


def _rounded(rows: DataFrame, seed: int) -> DataFrame:
    """Round the chances within each (``source``, ``part``)."""

    def of(group: pd.DataFrame) -> pd.DataFrame:
        return _round(group, seed + int(group["part"].iloc[0]))

    return rows.groupBy("source", "part").applyInPandas(of, rows.schema)


def copies(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    doc_id: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies``
    for every row; ``size`` counts the words of a document (null: 0). Sources
    are weighed as in ``targets``. No document is taken more than ``most``
    times, rounded up. A document without words is taken once. The same rows and
    seed give the same copies, however they are partitioned; null is a source
    like any other, and rows that repeat an id are rounded one by one.
    """
    rows = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
    )
    rows = staged(rows, "document_sizes")
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sums = staged(sums, "source_sizes")
    wanted = targets(sums.select("source", "source_size"), weights, most)
    wanted = wanted.join(sums.select(F.col("source").alias("of"), "n"), F.col("source").eqNullSafe(F.col("of")))
    wanted = staged(wanted.drop("of").withColumnRenamed("source", "of"), "source_targets")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rows = rows.join(wanted, rows["source"].eqNullSafe(wanted["of"])).select(
        "doc_id", "source", "size", "source_size", "target", "n", rate.alias("rate")
    )
    sure = F.floor(F.col("rate") + _SLACK)
    groups = F.ceil(F.col("n") / GROUP)
    rows = rows.select(
        "doc_id", "source", "size", "source_size", "target", sure.alias("sure"),
        F.greatest(F.col("rate") - sure, F.lit(0.0)).alias("chance"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), groups).alias("part"),
    )
    is_open = (F.col("chance") > _SLACK) & (F.col("chance") < 1 - _SLACK)
    most_groups = int(sums.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0] + GROUP - 1) // GROUP
    done = []
    level = 0
    while True:
        level += 1
        rows = staged(_rounded(rows, seed + (level << 40)), "rounded_copies")
        if most_groups <= 1:
            break
        done.append(rows.where(~is_open))
        rows = rows.where(is_open).withColumn("part", F.floor(F.col("part") / GROUP))
        most_groups = -(-most_groups // GROUP)
    for part in done:
        rows = rows.union(part)
    # The last open document of a source falls to the nearer side of its target.
    taken = (F.col("sure") + F.round("chance")).cast("bigint")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("copies"))
