"""Embedding whitening by shifted CholeskyQR: principal components from a few
passes that each gather one small matrix of inner products."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passes that orthogonalise the rows. The first is shifted, so that it works
#: for nearly dependent dimensions too; two more reach double precision.
PASSES = 3

#: What is left of a unit-sized dimension once it is known to depend on those
#: before it: less than this is rounding.
NOTHING = 1e-12


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    def bad(v):
        value = v.cast("double")
        return F.coalesce(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(True))

    return vector.isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(False))


def _rows(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    flat = batch.column(batch.schema.get_field_index(name)).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, rows.size + 1, rows.shape[1] or 1, dtype=np.int32) if rows.shape[1] \
        else np.zeros(len(rows) + 1, np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))


def triangular_factor(gram: np.ndarray, least: float) -> np.ndarray:
    """Upper triangular R with R'R = ``gram``. A dimension that adds less than
    ``least`` to those before it gets a row of zeros."""
    rest, factor = gram.copy(), np.zeros_like(gram)
    for i in range(len(gram)):
        if rest[i, i] > least:
            factor[i, i:] = rest[i, i:] / np.sqrt(rest[i, i])
            rest[i:, i:] -= np.outer(factor[i, i:], factor[i, i:])
    return factor


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q with Q R = ``rows`` by substitution; zero where R has a zero row."""
    out = np.zeros_like(rows)
    for i in np.flatnonzero(np.diag(factor)):
        out[:, i] = (rows[:, i] - out[:, :i] @ factor[:i, i]) / factor[i, i]
    return out


def _gram(vectors: DataFrame, name: str, width: int, prepare) -> np.ndarray:
    """Inner products of all pairs of columns of the prepared rows. Tasks add
    up their own rows; rows of these sums are added up by number, so that the
    driver receives one matrix however many tasks there are."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = prepare(_rows(batch, name, width))
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), _lists(total)], ["at", "row"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[at] = sums.get(at, 0.0) + row.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), _lists(np.stack(list(sums.values())))], ["at", "row"])

    schema = "at int, row array<double>"
    rows = vectors.select(name).mapInArrow(partial, schema).repartition("at").mapInArrow(added, schema).collect()
    return np.array([r["row"] for r in sorted(rows, key=lambda r: r["at"])])


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``count`` rows: ``sums`` per dimension, one
    unit vector per column of ``components``, and the variance along each,
    falling. Dimensions without variance have no component."""

    count: int
    sums: list
    components: np.ndarray
    variances: np.ndarray

    def prepared(self, rows: np.ndarray, most: int | None = None) -> np.ndarray:
        """``rows`` centred, projected and scaled to unit variance."""
        scaled = self.components[:, :most] / np.sqrt(self.variances[:most])
        return (rows - np.array(self.sums, float) / self.count) @ scaled


def fit_whitening(vectors: DataFrame, name: str) -> Whitening | None:
    """Components of the column ``name``, an array of numbers per row, all of
    one length and finite (see ``is_whole``). Without rows there are none.

    Every pass computes the inner products of the centred rows, already made
    orthogonal by the factors so far, and takes their triangular factor. The
    product of all factors holds what the rows hold but for a rotation, so its
    singular values and vectors are theirs. The covariance itself, whose small
    eigenvalues would drown in rounding, is never decomposed."""
    width = vectors.select(F.max(F.size(name))).first()[0]
    if not width:
        return None
    at = vectors.agg(F.count(F.lit(1)), *[F.sum(F.col(name)[i]) for i in range(width)]).first()
    count, sums = at[0], list(at[1:])
    mean, factors = np.array(sums, float) / count, []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for factor in factors:
            rows = solved(rows, factor)
        return rows

    whole = np.eye(width)
    for turn in range(PASSES):
        gram = _gram(vectors, name, width, orthogonal)
        if turn == 0:
            shift = 11 * (count * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
            gram = gram + shift * np.eye(width)
        factors.append(triangular_factor(gram, 0.0 if turn == 0 else NOTHING))
        whole = factors[-1] @ whole
    _, sizes, directions = np.linalg.svd(whole)
    rank = np.count_nonzero(np.diag(factors[-1]))
    return Whitening(count, sums, directions[:rank].T, sizes[:rank] ** 2 / count)


def whitened(vectors: DataFrame, name: str, fitted: Whitening, most: int | None = None) -> DataFrame:
    """``vectors`` with the column whitened: each row's place along the first
    ``most`` components (all, if None), with variance one over the fitted rows."""
    width = len(fitted.sums)

    @F.arrow_udf("array<double>")
    def placed(column: pa.Array) -> pa.Array:
        return _lists(fitted.prepared(column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width), most))

    return vectors.withColumn("whitened", placed(F.col(name)))


def identity_error(vectors: DataFrame, name: str, fitted: Whitening, most: int | None = None) -> float:
    """How far the covariance of the whitened fitted rows is from the
    identity: the largest absolute entry of the difference."""
    gram = _gram(vectors, name, len(fitted.sums), lambda rows: fitted.prepared(rows, most))
    return float(np.abs(gram / fitted.count - np.eye(len(gram))).max(initial=0.0))
