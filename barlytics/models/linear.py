"""Ridge regression for many groups at once from distributed sufficient statistics.

Each group (a series and a target, say) gets its own linear model
``y = X beta``.  Rows are never gathered per group: every task reduces its
own rows to one array per group with NumPy, the arrays of a group are added
up after one small shuffle, and each group's small system is solved
independently.  Memory per group depends on the number of features, never
on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of partial sums that a task holds before it passes them on.
HELD_BYTES = 64 << 20


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """A column of equally long arrays as one matrix, without Python objects per row."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


def _summed(batches: Iterator[pa.RecordBatch], keys: list[str],
            parts: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """Add up arrays by key; ``parts`` gives those of a batch, each with a row that has its key.

    Beyond ``HELD_BYTES``, the sums so far are passed on when a new key comes: whole sums if
    the rows are sorted by key, else parts of sums.
    """
    def table() -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*sums), types)]
        stats = pa.array(list(sums.values()), pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([*columns, stats], names=[*keys, "stats"])

    sums: dict[tuple, np.ndarray] = {}
    for batch in batches:
        types = [batch.schema.field(c).type for c in keys]
        for row, values in parts(batch):
            key = tuple(batch.column(c)[row].as_py() for c in keys)
            if key in sums:
                sums[key] = sums[key] + values
                continue
            if len(sums) * values.nbytes > HELD_BYTES:
                yield table()
                sums = {}
            sums[key] = values
    if sums:
        yield table()


def sufficient_statistics(df: DataFrame, keys: Sequence[str], p: int, k: int,
                          x_col: str = "x", y_col: str = "y", inputs: int | None = None,
                          features: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Per group: ``stats``, the upper triangle of Z'Z for Z = [X, Y] row by row, then the number of rows.

    ``x_col`` holds p features and ``y_col`` k targets per row, both
    ``array<double>``.  Rows with a null value in either are skipped.  With ``features``,
    ``x_col`` holds only ``inputs`` values per row, of which ``features`` makes the p
    features of a whole batch, so that wide rows never leave their task.
    """
    keys = list(keys)
    upper = np.triu_indices(p + k)
    schema = T.StructType(_key_fields(df, keys) + [T.StructField("stats", T.ArrayType(T.DoubleType()))])

    def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        if not batch.num_rows:
            return
        x = _matrix(batch, x_col, inputs or p)
        z = np.hstack([features(x) if features else x, _matrix(batch, y_col, k)])
        group = batch.select(keys).to_pandas().groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
        order = np.argsort(group, kind="stable")
        order = order[~np.isnan(z[order]).any(axis=1)]
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(rows):
                yield int(rows[0]), np.append((z[rows].T @ z[rows])[upper], len(rows))

    def stored(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        return enumerate(_matrix(batch, "stats", len(upper[0]) + 1))

    parts = df.select(*keys, x_col, y_col).mapInArrow(lambda batches: _summed(batches, keys, products), schema)
    by_key = parts.repartition(*keys).sortWithinPartitions(*keys)
    return by_key.mapInArrow(lambda batches: _summed(batches, keys, stored), schema)


def solve_ridge(stats: DataFrame, keys: Sequence[str], p: int, k: int, ridge: float = 1.0,
                free: Sequence[int] = (0,)) -> DataFrame:
    """Solve ``(X'X + ridge * D) B = X'Y`` per group.

    ``D`` is the identity except at the ``free`` positions (the intercept by
    default), which are not penalised.  Returns ``beta`` (p*k, row-major by
    feature), ``sse`` (k residual sums of squares) and ``n`` per group.
    """
    keys = list(keys)
    schema = T.StructType(_key_fields(stats, keys) + [
        T.StructField("beta", T.ArrayType(T.DoubleType())),
        T.StructField("sse", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
    ])
    penalty = np.full(p, float(ridge))
    for i in free:
        penalty[i] = 0.0
    upper = np.triu_indices(p + k)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            betas, sses, ns = [], [], []
            for vec in pdf["stats"]:
                v = np.asarray(vec, dtype=float)
                z = np.zeros((p + k, p + k))
                z[upper] = v[:-1]
                z += np.triu(z, 1).T
                xtx, xty, yty = z[:p, :p], z[:p, p:], np.diag(z)[p:]
                a = xtx + np.diag(penalty)
                try:
                    b = np.linalg.solve(a, xty)
                except np.linalg.LinAlgError:
                    b = np.linalg.lstsq(a, xty, rcond=None)[0]
                sse = yty - 2 * np.einsum("pk,pk->k", b, xty) + np.einsum("pk,pq,qk->k", b, xtx, b)
                betas.append(b.ravel().tolist())
                # What rounding of the sums alone can leave is no residual.
                sses.append(np.where(sse > 16 * p * np.finfo(float).eps * yty, sse, 0.0).tolist())
                ns.append(int(round(v[-1])))
            out = pdf[keys].copy()
            out["beta"], out["sse"], out["n"] = betas, sses, ns
            yield out

    return stats.mapInPandas(solve, schema)


def dot(a, b):
    """Dot product of two ``array<double>`` columns, evaluated in the JVM."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
