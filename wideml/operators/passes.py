"""Passes over a table in which every task adds up arrays of its own rows.

Iterative fits ask the same table for new sums again and again. ``sums_of``
runs one such pass: numpy works on the record batches inside the tasks, and
what the tasks found is added for each item in a grouped reduction. Only the
totals, whose size depends on the models and not on the rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

_SUMS = "item int, total binary"


def matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Columns of a batch as doubles, one row a column. A null is an error."""
    out = np.empty((len(columns), batch.num_rows))
    for k, name in enumerate(columns):
        column = batch.column(name)
        if column.null_count:
            raise ValueError(f"{name} has null values")
        out[k] = column.to_numpy(zero_copy_only=False)
    return out


def sums_of(rows: DataFrame, measure: Callable[[pa.RecordBatch], dict[int, np.ndarray]],
            finish: Callable[[int, np.ndarray], np.ndarray] | None = None) -> dict[int, np.ndarray]:
    """Add up ``measure(batch)`` over all batches: one flat array of doubles for each item.

    ``finish(item, total)`` may reduce a total further, still inside a task.
    """
    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for item, part in measure(batch).items():
                    if item in totals:
                        totals[item] += part
                    else:
                        totals[item] = np.array(part, dtype=float)
        for item, total in totals.items():  # one by one, so that no batch is large
            yield pa.RecordBatch.from_arrays([pa.array([item], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["item", "total"])

    def added(pdf: pd.DataFrame) -> pd.DataFrame:
        item = int(pdf["item"].iloc[0])
        total = np.zeros(len(pdf["total"].iloc[0]) // 8)
        for part in pdf["total"]:
            total += np.frombuffer(part)
        return pd.DataFrame({"item": [item], "total": [(total if finish is None else finish(item, total)).tobytes()]})

    found = rows.mapInArrow(run, _SUMS).groupBy("item").applyInPandas(added, _SUMS).collect()
    return {r["item"]: np.frombuffer(r["total"]) for r in found}
