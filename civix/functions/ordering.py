"""Global row numbers and running totals without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task.  Here the
rows are range-partitioned on the full sort key instead (Spark samples the key, so
ties on a leading column are split by the later ones), every row remembers its
partition and its position inside it, the result is checkpointed so those
positions are stable, and per-partition totals (one row per partition, so a size
bounded by the partition count) are turned into offsets that are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civix.functions.session import cut_lineage

_PID = "__pid"
_POS = "__pos"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _positioned(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    pid = F.spark_partition_id().cast("long")
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, pid)
              .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(pid, 33)))
    return cut_lineage(ranged)


def _offsets(positioned: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per partition, the totals of all earlier partitions (one small row per partition)."""
    totals = positioned.groupBy(_PID).agg(*[m.alias(k) for k, m in measures.items()])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_PID, *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"{k}__off")
                                 for k in measures])


def with_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) for the numbers
    to be deterministic.
    """
    pos = _positioned(df, order, num_partitions)
    offs = _offsets(pos, {"__n": F.count(F.lit(1))})
    return (pos.join(F.broadcast(offs), _PID)
            .withColumn(name, F.col("__n__off") + F.col(_POS) + F.lit(1))
            .drop(_PID, _POS, "__n__off"))


def with_running_sums(df: DataFrame, order: Sequence[Column | str], sums: dict[str, Column | str],
                      num_partitions: int | None = None) -> DataFrame:
    """Add, for each ``name: column`` in ``sums``, the running sum up to and including the row.

    Running sums restart nowhere: they run over the whole frame in ``order``.
    """
    exprs = {k: (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()}
    base = df.select("*", *[e.alias(f"{k}__val") for k, e in exprs.items()])
    pos = _positioned(base, order, num_partitions)
    offs = _offsets(pos, {k: F.sum(f"{k}__val") for k in exprs})
    upto = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = pos.select("*", *[F.sum(f"{k}__val").over(upto).alias(f"{k}__loc") for k in exprs])
    out = local.join(F.broadcast(offs), _PID)
    for k in exprs:
        out = out.withColumn(k, F.col(f"{k}__off") + F.col(f"{k}__loc"))
    drop = [_PID, _POS] + [f"{k}__{s}" for k in exprs for s in ("val", "loc", "off")]
    return out.drop(*drop)


def with_group_running_sums(df: DataFrame, group: str, order: Sequence[Column | str],
                            sums: dict[str, Column | str], num_partitions: int | None = None) -> DataFrame:
    """Running sums in ``order`` that restart at every value of ``group``.

    Global running sums over (group, order) minus the totals of all earlier
    groups. The group totals table has one row per group, so this suits a
    modest number of groups (months, features) of any size each.
    """
    exprs = {k: (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()}
    base = df.select("*", *[e.alias(f"{k}__g") for k, e in exprs.items()])
    run = with_running_sums(base, [F.col(group), *order], {k: f"{k}__g" for k in exprs}, num_partitions)
    totals = base.groupBy(group).agg(*[F.sum(f"{k}__g").alias(f"{k}__t") for k in exprs])
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(group, *[F.coalesce(F.sum(f"{k}__t").over(before), F.lit(0)).alias(f"{k}__p")
                                   for k in exprs])
    out = run.join(F.broadcast(prior), group)
    for k in exprs:
        out = out.withColumn(k, F.col(k) - F.col(f"{k}__p"))
    return out.drop(*[f"{k}__{s}" for k in exprs for s in ("g", "p")])
