"""Helpers the corpus operators share: stored intermediate tables, joins that survive heavy keys, training folds."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civix.functions.session import remove_work_dir, work_dir

#: A table of short rows is broadcast up to this many rows (some 50 MB); larger ones are shuffled.
BROADCAST_ROWS = 500_000

#: A key is heavy when it holds at least one row in this many, so there are never more heavy keys than this.
HEAVY_SHARE = 1024


_scratch: list[list[str]] = []


def store(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written table.

    Later steps read the files, so they survive the loss of any executor and know the table's true size. Inside
    ``scratch_tables``, only a ``lasting`` one outlives the block.
    """
    path = work_dir(df.sparkSession, name)
    if _scratch and not lasting:
        _scratch[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On leaving, delete the tables that ``store`` has written inside, once nothing reads them any more."""
    _scratch.append([])
    try:
        yield
    finally:
        for path in _scratch.pop():
            remove_work_dir(spark, path)


def match(rows: DataFrame, table: DataFrame, on: list[str], how: str, copies: str, total: int) -> DataFrame:
    """Join ``rows`` to a stored ``table`` that has one row per key, whatever share of the rows one key holds.

    ``how`` is ``inner``, ``left`` or ``left_semi``; ``copies`` names the column of ``table`` that counts the key's
    rows among ``total``. A table within ``BROADCAST_ROWS`` is broadcast. Of a larger one only the heavy keys are
    (at most ``HEAVY_SHARE``), and the light keys are shuffled, so no task receives a heavy key's rows.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), on, how)
    heavy = F.broadcast(table.where(F.col(copies) * HEAVY_SHARE >= total))
    light = table.where(F.col(copies) * HEAVY_SHARE < total)
    return (rows.join(heavy, on, "left_semi" if how == "left_semi" else "inner")
            .unionByName(rows.join(heavy, on, "left_anti").join(light, on, how)))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast of a stored table within ``BROADCAST_ROWS``; leave a larger one to the planner."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from; null ids are neither held out nor learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def bounded_sample(df: DataFrame, key: list[str], rows: int) -> DataFrame:
    """One row for each different ``key`` of a sample, the same on every run.

    About ``rows`` values at most of the key's first column are drawn evenly by their hash, however often they are
    repeated. Only that column decides, so Spark can draw before it joins or shuffles long texts.
    """
    drawn = F.xxhash64(key[0], F.lit("sample"))
    share, sample = rows / max(rows, df.count()), df
    while share < 1:
        sample = df.where(drawn < F.lit(int(share * 2 ** 64) - 2 ** 63))
        found = sample.select(F.count_distinct(drawn)).first()[0]
        if 10 * found >= 9 * rows:
            break
        # Repeated values leave room for more.
        share, sample = share * min(8, rows / max(found, 1)), df
    return sample.dropDuplicates(key).sortWithinPartitions(*key)
