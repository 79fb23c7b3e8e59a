"""Mixing sources to target weights by systematic sampling (Madow, 1949). It uses built-in functions only.

The documents of a source are laid end to end, each as long as its expected number of copies, behind one random
offset. A document is taken once for every integer that falls on it. Laying them out by size keeps the words taken
from a source within one document of its target.

No task sees a whole source: the prefix sum runs over a source's distinct sizes, then over the salts of one size,
and only then over the documents of one salt.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from duewatch.errors import InputRefused
from duewatch.llm.columns import ROW, pack_rows, unpack_rows
from duewatch.operators.joins import SALT_COLUMN, salt_bucket
from duewatch.operators.ordering import with_row_numbers, running_totals
from duewatch.operators.small import table_from_rows
from duewatch.sources.storage import materialize

# Sums of decimals are exact, so the sample does not depend on the order in which tasks add them.
_DIGITS = 9
_COPIES = f"decimal(15, {_DIGITS})"
_SUM = f"decimal(27, {_DIGITS})"


@dataclass(frozen=True)
class Mixture:
    """How much to take from each source.

    ``weights`` either maps source names to weights, with 0 for any other source, or is a pattern that repeats over
    the sources in code point order, null last. The sources share ``budget`` times the size of all documents. No
    target exceeds ``max_copies`` times its source's size; the excess goes to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 42

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_copies) < 0:
            raise InputRefused(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def _add_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = table_from_rows(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            named.select(struct("name").alias("source"), "weight"), "source", "left"
        ).fillna(0)
    numbered = with_row_numbers(sources, [], [col("source.name").asc_nulls_last()])
    weight = lit([float(weight) for weight in weights])[
        (col("row_number") - 1) % len(weights)
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _compute_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Each source's ``target``, and the ``expected`` copies of each of its documents.

    Sources fill up in the order of their size per weight. Supposing that all before one are full gives a share per
    unit of weight for the rest, and the largest of these shares is where resharing the excess would end.
    """
    weighted = materialize(_add_source_weights(sources, mixture.weights))
    size = col("source_size")
    weight = col("weight")
    budget = mixture.budget * (weighted.agg(F.sum(size)).first()[0] or 0)
    filling = running_totals(
        weighted.filter(weight > 0),
        [],
        [size / weight, "source"],
        ["source_size", "weight"],
    )
    left = budget - mixture.max_copies * (col("source_size_through") - size)
    share = (
        filling.agg(
            F.max(left / (col("weight_total") - col("weight_through") + weight))
        ).first()[0]
        or 0.0
    )
    target = least(share * weight, mixture.max_copies * size)
    expected = coalesce(try_divide(target, size), lit(0)).cast(_COPIES)
    return weighted.select(
        "source", size, target.alias("target"), expected.alias("expected")
    )


def _add_cell_offsets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the source's figures and ``start``: its offset plus the expected copies of all cells before this one."""
    sources = cells.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sizes = cells.groupBy("source", "size").agg(F.sum("count").alias("count"))
    length = (col("expected") * col("count")).cast(_SUM)
    sizes = materialize(
        sizes.join(
            _compute_targets(materialize(sources), mixture), "source"
        ).withColumn("length", length)
    )

    offset = (
        pmod(xxhash64(lit(mixture.seed), "source"), lit(10**_DIGITS)) / 10**_DIGITS
    ).cast(_COPIES)
    starts = running_totals(sizes, ["source"], ["size"], ["length"]).select(
        *("source", "size", "source_size", "target", "expected"),
        (offset + col("length_through").cast(_SUM) - col("length")).alias("start"),
    )
    through = (
        F.sum(length)
        .over(Window.partitionBy("source", "size").orderBy(SALT_COLUMN))
        .cast(_SUM)
    )
    return cells.join(starts, ["source", "size"]).withColumn(
        "start", col("start") + through - length
    )


def _with_copies(
    documents: DataFrame, mixture: Mixture, size: Column, identity: Column, source: str
) -> DataFrame:
    rows = pack_rows(
        documents,
        source=struct(col(source).cast("string").alias("name")),
        size=greatest(size.cast("long"), lit(0)),
        draw=xxhash64(lit(mixture.seed), identity),
    ).withColumn(SALT_COLUMN, salt_bucket("draw"))
    cell = ["source", "size", SALT_COLUMN]
    starts = _add_cell_offsets(materialize(rows.groupBy(*cell).count()), mixture)
    so_far = (
        Window.partitionBy(*cell)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = rows.join(starts, cell).withColumn(
        "end", col("start") + F.sum("expected").over(so_far)
    )
    return placed.withColumn(
        "copies", (floor("end") - floor(col("end") - col("expected"))).cast("int")
    )


def plan_mix(
    documents: DataFrame,
    mixture: Mixture,
    size: Column,
    identity: Column,
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and the ``copies`` to take of it.

    ``size`` measures a document, in words or tokens say; null or negative counts as 0. ``identity`` orders
    documents of equal size at random, the same way on every run with that seed. Every row is a document, so a
    repeated row is drawn again, and rows equal in source, size and identity are interchangeable. Null is a source
    like any other. A source of size 0 has the target 0 and gives no copies.
    """
    sampled = _with_copies(documents, mixture, size, identity, source_column)
    return unpack_rows(sampled, "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    size: Column,
    identity: Column,
    source_column: str = "source",
) -> DataFrame:
    """Each row, unchanged, as many times as :func:`plan_mix` says."""
    sampled = _with_copies(documents, mixture, size, identity, source_column)
    return unpack_rows(sampled.select(ROW, explode(array_repeat(lit(0), "copies"))))
