"""Range partitioning by id, for ordered processing that is too large for a single task."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.columns import column


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges, each identified by its upper bound: the largest id present in it.

    The bounds are constants, so a retried task assigns every row to the same range.
    """

    ends: tuple[int, ...]

    @classmethod
    def even(cls, df: DataFrame, id_column: str, n_ranges: int) -> "IdRanges":
        """Build up to ``n_ranges`` ranges with similar row counts, scanning only the id column."""
        ids = column(id_column).cast("bigint")
        probabilities = F.lit(np.arange(1, n_ranges + 1) / n_ranges)
        stats_df = df.agg(
            F.percentile_approx(ids, probabilities, max(1000, 10 * n_ranges)),
            F.max(ids),
        )
        quantiles, max_id = stats_df.first()
        return cls(tuple(sorted({*(quantiles or ()), max_id or 0})))

    def number_of(self, ids: Column) -> Column:
        """Find the zero-based range index of each id using binary search."""
        steps = [1 << bit for bit in reversed(range(len(self.ends).bit_length()))]

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(self.end_of(index + step - 1) < ids, index + step).otherwise(
                index
            )

        return F.aggregate(F.lit(steps), F.lit(0), advance_index)

    def end_of(self, range_index: Column) -> Column:
        return F.get(F.lit(np.array(self.ends, np.int64)), range_index)
