"""Mixing a corpus to target weights by iterative proportional fitting, in built-in functions only.

Tokens are summed per cell, a combination of source, language and topic or whichever columns are
raked. Each sweep rescales the cells so that one column's levels after the other get their target
number of tokens. A cell's weight, capped at 1, is the probability of sampling its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup
from wardhouse.operators.rows import alias_columns
from wardhouse.scratch import materialize

# Up to this many cells are raked in one partition, which takes no shuffle; more are joined.
SMALL_CELL_COUNT_THRESHOLD = 100_000
_SWEEPS_PER_CHECK = 4
# Keeps the weights of a level that cannot reach its target finite.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class Marginal:
    """The wanted token shares of one column's levels.

    Levels in ``shares`` get theirs. The others divide the rest in proportion to their tokens to the
    power ``exponent``: 1 keeps their mix and 0 makes them equal. The shares of the levels that
    occur are then scaled to add up to 1. Null is the level ``""``.
    """

    column: str
    exponent: float = 1.0
    shares: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Mix:
    """Each cell's ``probability``; ``gap`` is the worst miss of a target over the budget."""

    marginals: Sequence[Marginal]
    cells: DataFrame
    gap: float


def calibrate_mix(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
    few_cells: int = SMALL_CELL_COUNT_THRESHOLD,
) -> Mix:
    """Rake the ``tokens`` of all documents so that a sample of ``token_share`` meets the marginals.

    No document is repeated, so a level that is too small for its target is taken whole and the miss
    shows in ``gap``. Raking ends when the gap is within ``tolerance`` or has stopped shrinking.
    Null or negative token counts are 0, repeated rows all count, and an empty table gives no cells.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    levels = _level_columns(marginals)
    tokens = F.sum(F.greatest("tokens", F.lit(0))).cast("double").alias("tokens")
    cells = materialize(docs.groupBy(alias_columns(**levels)).agg(tokens), "cells")
    count, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    rake = _RakingSolver(
        list(levels), token_share * (total or 1), is_small=count <= few_cells
    )
    cells = rake.with_targets(cells, marginals).withColumn("weight", F.lit(token_share))
    gap = 1.0
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        cells = rake.sweeps(cells, _SWEEPS_PER_CHECK)
        gap_before, gap = gap, rake.gap(cells)
        if gap <= tolerance or abs(gap_before - gap) <= tolerance / 10:
            break
    return Mix(
        marginals,
        cells.select(*levels, _sampling_probability().alias("probability")),
        gap,
    )


def draw_mix(docs: DataFrame, mix: Mix, seed: int = 0) -> DataFrame:
    """Add or replace ``probability`` and ``sampled``.

    The draw is a hash of ``seed`` and ``doc_id``, so it is the same in every run and after every
    retry, and rows with an equal or null id draw alike. A cell that the mix has not seen has
    probability 0.
    """
    levels = _level_columns(mix.marginals)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / (1 << 52)
    rows = docs.drop("probability", "sampled").select(
        alias_columns(doc=F.struct("*"), draw=draw, **levels)
    )
    probability = F.coalesce("probability", F.lit(0.0))
    return rows.join(mix.cells, list(levels), "left").select(
        "doc.*",
        probability.alias("probability"),
        (F.col("draw") < probability).alias("sampled"),
    )


def _level_columns(marginals: Sequence[Marginal]) -> dict[str, Column]:
    return {
        f"level_{number}": F.coalesce(F.col(marginal.column).cast("string"), F.lit(""))
        for number, marginal in enumerate(marginals)
    }


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _expected_tokens() -> Column:
    return F.col("tokens") * _sampling_probability()


@dataclass(frozen=True)
class _RakingSolver:
    """Steps on the table of cells. Each cell carries the target of each of its levels."""

    levels: Sequence[str]
    budget: float
    is_small: bool

    def with_targets(
        self, cells: DataFrame, marginals: Sequence[Marginal]
    ) -> DataFrame:
        """Sums over levels are sums over cells, each counting by its share of its level."""
        cells, claims, sums = self._laid_out(cells), {}, []
        for level, marginal in zip(self.levels, marginals):
            cells = self._with_sum(cells, level, F.col("tokens"), f"{level}_tokens")
            size = F.col(f"{level}_tokens")
            given = (
                F.when(F.col(level) == name, share)
                for name, share in marginal.shares.items()
            )
            fixed = F.coalesce(*given, F.lit(None).cast("double"))
            claims[level] = fixed, F.when(
                fixed.isNull() & (size > 0), size**marginal.exponent
            )
            sums += [
                F.sum(claim * F.try_divide("tokens", size)) for claim in claims[level]
            ]
        totals = [total or 0.0 for total in cells.agg(*sums).first()]
        for level, all_fixed, all_free in zip(self.levels, totals[::2], totals[1::2]):
            fixed, free = claims[level]
            rest = max(0.0, 1 - all_fixed) if all_free else 0.0
            share = F.coalesce(fixed, free * (rest / (all_free or 1)), F.lit(0.0))
            target = share * self.budget / (all_fixed + rest or 1)
            cells = cells.withColumn(f"{level}_target", target)
        return cells

    def sweeps(self, cells: DataFrame, count: int) -> DataFrame:
        cells = self._laid_out(cells)
        for sweep in range(1, count + 1):
            for level in self.levels:
                cells = self._with_sum(cells, level, _expected_tokens(), "expected")
                factor = F.coalesce(
                    F.try_divide(f"{level}_target", "expected"), F.lit(1.0)
                )
                weight = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
                cells = cells.withColumn("weight", weight).drop("expected")
            if sweep == count or not self.is_small:
                cells = materialize(cells, "raked-cells")
        return cells

    def gap(self, cells: DataFrame) -> float:
        cells = self._laid_out(cells)
        misses = [F.lit(0.0)]
        for level in self.levels:
            cells = self._with_sum(
                cells, level, _expected_tokens(), f"{level}_expected"
            )
            misses.append(F.abs(F.col(f"{level}_expected") - F.col(f"{level}_target")))
        return (cells.agg(F.max(F.greatest(*misses))).first()[0] or 0.0) / self.budget

    def _laid_out(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.is_small else cells

    def _with_sum(
        self, cells: DataFrame, level: str, value: Column, name: str
    ) -> DataFrame:
        """Add the sum of ``value`` over all cells of the same level."""
        if self.is_small:
            return cells.withColumn(name, F.sum(value).over(Window.partitionBy(level)))
        return lookup(
            cells, cells.groupBy(level).agg(F.sum(value).alias(name)), [level]
        )
