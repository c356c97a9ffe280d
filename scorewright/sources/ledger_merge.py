"""Restartable upsert of batches into one table with a key, such as the ledger by ``trans_id``.

Batches arrive in order, each with a number; a batch may repeat rows that were merged before.
Each batch is stored once, as it came, in a layer of its own, and readers keep every key's row
of the newest batch. As soon as :data:`FAN` layers of one level have gathered, they become one
layer of the next level, so a row is rewritten once per level, not with every batch, and readers
meet few layers. A rerun skips batches up to the last one merged, so stopping after any batch
and starting again neither loses nor applies a batch twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.sources.parted_table import PartedTable

# Layers of one level that are merged into one.
FAN = 16
# Number of the batch that brought a row, in the stored layers.
BATCH = "_batch"
KEY = "key"


def newest_rows(layers: DataFrame) -> DataFrame:
    """Of all stored rows of a key, the one that the newest batch brought, with its batch number.

    Rows are shuffled before they are sorted, so that a task sorts only one shuffle partition.
    """
    keys = [field.name for field in layers.schema if field.metadata.get(KEY)]
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(BATCH)))
    return layers.repartition(*keys).withColumn("_place", newest).where("_place = 1").drop("_place")


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as of the last merged batch."""
    layers = PartedTable(spark, root).read()
    return None if layers is None else newest_rows(layers).drop(BATCH)


def full_level(layers: Sequence[str], fan: int) -> tuple[list[str], int]:
    """The layers to merge with the next batch, and the level of the layer that it becomes.

    Layers are named ``level-number``, oldest first, so their levels never rise.
    """
    merged: list[str] = []
    level = 0
    while len(same := [name for name in layers if name.startswith(f"{level}-")]) >= fan - 1:
        merged, level = same + merged, level + 1
    return merged, level


def merge_batches(
    spark: SparkSession,
    batches: Iterable[tuple[int, DataFrame]],
    root: str,
    keys: Sequence[str] = ("trans_id",),
    stop_after: int | None = None,
    fan: int = FAN,
) -> DataFrame | None:
    """Merge ``(number, batch)`` pairs in order into the table under ``root``.

    Batches numbered at or below the last merged one are skipped. ``stop_after`` ends the run
    after merging that batch, as an interrupted run would. Returns the table.
    """
    table = PartedTable(spark, root)
    done = table.last_commit()
    for number, batch in batches:
        if done is not None and number <= done:
            continue
        columns = [F.col(c).alias(c, metadata={KEY: True}) if c in keys else F.col(c) for c in batch.columns]
        rows = batch.select(*columns, F.lit(number).cast("long").alias(BATCH))
        merged, level = full_level(list(table.parts()), fan)
        if merged:
            rows = newest_rows(table.read(merged).unionByName(rows))
        table.add(rows, f"{level}-{number:09d}", number, instead_of=merged)
        done = number
        if stop_after is not None and number >= stop_after:
            break
    return current_table(spark, root)
