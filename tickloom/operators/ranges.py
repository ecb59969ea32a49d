"""Assign rows to ranges whose bounds are tuples of integers.

The lookup is a binary search in the JVM, so the query plan is the same size for two ranges as for
tens of thousands. A ``CASE`` tree or a chain of projections would grow with the number of ranges
and take longer to optimize than to execute.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A double represents every integer up to this value exactly.
MAX_EXACT_DOUBLE_INT = 2**53

Number = TypeVar("Number", int, Column)


def with_range_number(
    df: DataFrame,
    output_col: str,
    sort_key: Sequence[Column],
    bounds: Sequence[tuple[int, ...]],
) -> DataFrame:
    """Add ``output_col``, the number of ``bounds`` at or before ``sort_key`` in lexicographic order.

    ``Bucketizer`` searches on a single double, so each key component is replaced by its rank among
    the corresponding bound values, and the ranks are encoded as one mixed-radix number.

    Every bound component except the last must be below ``MAX_EXACT_DOUBLE_INT`` in magnitude. The
    last is compared as a double, which may shift a bound slightly but preserves row order.
    """
    *leading_values, last_values = (set(map(float, values)) for values in zip(*bounds))
    if any(
        abs(value) >= MAX_EXACT_DOUBLE_INT
        for values in leading_values
        for value in values
    ):
        raise ValueError("a bound is too large to be told from its neighbours")
    # Give each leading value its own rank, since the next component only breaks exact ties.
    splits = [
        *(
            sorted(values | {value + 1 for value in values})
            for values in leading_values
        ),
        sorted(last_values),
    ]
    if math.prod(len(col_splits) + 1 for col_splits in splits) > MAX_EXACT_DOUBLE_INT:
        raise ValueError("too many different bounds")

    def encode_ranks(ranks: Sequence[Number]) -> Number:
        encoded = 0
        for rank, col_splits in zip(ranks, splits):
            encoded = encoded * (len(col_splits) + 1) + rank
        return encoded

    rank_cols = [f"_rank_{index}" for index in range(len(splits))]
    ranked = _bucketize(df, dict(zip(rank_cols, sort_key)), splits)
    encoded_bounds = {
        encode_ranks(list(map(bisect.bisect, splits, map(float, bound))))
        for bound in bounds
    }
    bucketed = _bucketize(
        ranked,
        {output_col: encode_ranks(list(map(F.col, rank_cols)))},
        [sorted(encoded_bounds)],
    )
    return bucketed.drop(*rank_cols).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def _bucketize(
    df: DataFrame, exprs: dict[str, Column], splits: list[list[float]]
) -> DataFrame:
    """Add a bucket index column per named expression: the number of splits at or below its value."""
    inputs = {f"{name}_of": expr.cast("double") for name, expr in exprs.items()}
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *col_splits, math.inf] for col_splits in splits],
        inputCols=list(inputs),
        outputCols=list(exprs),
    )
    return bucketizer.transform(df.withColumns(inputs)).drop(*inputs)
