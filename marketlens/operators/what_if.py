"""What-if analysis: how much revenue stays if sellers whose one-star share
is above a cutoff leave, for a ladder of cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import money

# The cutoff ladder: 0.00 to 0.50 in steps of 0.05, then 1.00.
DEFAULT_CUTOFFS = tuple(round(0.05 * i, 2) for i in range(11)) + (1.0,)


def profit_what_if(entities: DataFrame, cutoffs=DEFAULT_CUTOFFS,
                   share: str = "share_of_one_stars", profit: str = "revenue") -> DataFrame:
    """Per cutoff: entities kept (share <= cutoff, or share null), their total
    profit (null profit read as 0) and the change from keeping all.

    Profit is money and is summed exactly, so the change at a cutoff
    that keeps everyone is exactly 0. Each entity is placed once, at the first cutoff that keeps it; totals per
    cutoff are then running sums over the few cutoff rows. No entity is
    paired with every scenario, so the work stays one pass over the entities.
    """
    ladder = sorted(float(c) for c in cutoffs)
    first_kept = F.lit(None).cast("int")
    for i in reversed(range(len(ladder))):
        first_kept = F.when(F.col(share) <= F.lit(ladder[i]), F.lit(i)).otherwise(first_kept)
    # A null share is kept everywhere: place it at the first cutoff.
    first_kept = F.when(F.col(share).isNull(), F.lit(0)).otherwise(first_kept)
    placed = entities.select(first_kept.alias("first_kept"),
                             F.coalesce(money(profit), F.lit(0)).alias("p"))
    per_step = (placed.groupBy("first_kept")
                .agg(F.count(F.lit(1)).alias("k"), F.sum("p").alias("p")))
    steps = entities.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(ladder)], "first_kept int, cutoff double")
    # A dozen ladder rows plus one for entities no cutoff keeps: the windows
    # below run over those few rows only.
    rows = per_step.join(F.broadcast(steps), "first_kept", "full").select(
        "first_kept", "cutoff", F.coalesce("k", F.lit(0)).alias("k"),
        F.coalesce("p", F.lit(0)).alias("p"))
    running = (Window.orderBy(F.col("first_kept").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    everything = Window.partitionBy(F.lit(0))
    out = rows.select(
        "cutoff",
        F.sum("k").over(running).cast("bigint").alias("sellers_kept"),
        F.sum("p").over(running).alias("kept"),
        F.sum("p").over(everything).alias("whole"))
    return (out.where(F.col("cutoff").isNotNull())
            .select("cutoff", "sellers_kept",
                    F.col("kept").cast("double").alias("total_profit"),
                    (F.col("kept") - F.col("whole")).cast("double").alias("profit_change")))
