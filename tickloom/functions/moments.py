"""Executor-side code for return correlations: sums of products for one tile of the symbol-pair matrix.

This module imports nothing from the package, so it can be shipped to executors with the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOMENTS = ("sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
MOMENT_SCHEMA = "symbol_a string, symbol_b string, common_windows bigint, " + ", ".join(
    f"{name} double" for name in MOMENTS
)


def tile_moments(key: tuple[pa.Scalar, ...], returns: pa.Table) -> pa.Table:
    """Compute moment sums for each symbol pair across two blocks, over the bars common to both symbols.

    ``key`` starts with the two block IDs. The returns are pivoted into a zero-filled bar-by-symbol
    matrix, so four matrix multiplications produce the sums for all pairs at once.
    """
    symbols = pc.unique(returns["symbol"]).sort()
    col_idx = pc.index_in(returns["symbol"], symbols).to_numpy()
    bars, row_idx = np.unique(returns["bar"].to_numpy(), return_inverse=True)
    values, present = np.zeros((2, len(bars), len(symbols)))
    values[row_idx, col_idx] = returns["deviation"].to_numpy()
    present[row_idx, col_idx] = 1
    block_ids = np.zeros(len(symbols), dtype=np.int64)
    block_ids[col_idx] = returns["block"].to_numpy()

    counts = present.T @ present
    sums = values.T @ present
    squares = (values**2).T @ present
    products = values.T @ values

    in_tile = (block_ids[:, None] != block_ids[None, :]) | (
        key[0].as_py() == key[1].as_py()
    )
    a, b = np.nonzero(np.triu(in_tile & (counts > 0), 1))
    return pa.table(
        {
            "symbol_a": symbols.take(a),
            "symbol_b": symbols.take(b),
            "common_windows": counts[a, b].astype(np.int64),
            "sum_a": sums[a, b],
            "sum_b": sums[b, a],
            "sum_aa": squares[a, b],
            "sum_bb": squares[b, a],
            "sum_ab": products[a, b],
        }
    )
