"""Quantile cut-offs of a changing table, kept current from stored sketches.

A sketch takes new values but can't forget old ones.  Hence two are kept for every
measure, of all values ever added and of those since removed; the difference of
their ranks is the rank among the values that are left.  A batch of changes is
merged in without reading the rest of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values held by a sketch; ranks are then right within 0.13 % of the values it has seen.
SKETCH_SIZE = 4000
#: Points at which sketches are compared.
GRID = 2000


def sketches_of(rows: DataFrame, measures: Sequence[str], removed: bool = False) -> DataFrame:
    """Sketches of the non-null values of ``measures``: measure, removed, sketch (about 100 kB each)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    values = rows.select(F.explode(pairs).alias("_pair")).select("_pair.*").where("value is not null")
    return (values.groupBy("measure").agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
            .select("measure", F.lit(removed).alias("removed"), "sketch"))


def merged_sketches(*states: DataFrame) -> DataFrame:
    """The sketches of several batches as one per measure and kind."""
    return reduce(DataFrame.unionByName, states).groupBy("measure", "removed").agg(
        F.kll_merge_agg_double("sketch").alias("sketch"))


def _count() -> Column:
    return F.kll_sketch_get_n_double("sketch")


def worn_out(state: DataFrame) -> bool:
    """Whether over half of a measure's values are removed ones; build the sketches anew then.

    Until then the error of a rank stays below three times that of one sketch.
    """
    seen = state.groupBy("measure").agg(
        F.sum(F.when(~F.col("removed"), _count())).alias("added"), F.sum(F.when(F.col("removed"), _count())).alias("gone"))
    return not seen.where("2 * gone > added").isEmpty()


def running_cutoffs(state: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """The quantiles of the values left: measure and cuts, an array of doubles."""
    grid = F.expr("array(" + ", ".join(f"{(k + 0.5) / GRID!r}D" for k in range(GRID)) + ")")
    points = state.select(
        "measure", (F.when(F.col("removed"), -1).otherwise(1) * _count() / GRID).alias("weight"),
        F.explode(F.kll_sketch_get_quantile_double("sketch", grid)).alias("value"))
    whole = Window.partitionBy("measure")
    ranked = points.groupBy("measure", "value").agg(F.sum("weight").alias("weight")).select(
        "measure", "value", F.sum("weight").over(whole.orderBy("value")).alias("rank"), F.sum("weight").over(whole).alias("left"))
    cuts = [F.min(F.when(F.col("rank") >= (p - 1e-9) * F.col("left"), F.col("value"))) for p in probabilities]
    return ranked.where("left > 0.5").groupBy("measure").agg(F.array(*cuts).alias("cuts"))
