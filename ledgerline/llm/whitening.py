"""Whitening of embeddings: principal components with unit variance.

Entries are put on an integer grid (``STEPS`` steps a unit), which makes every sum
exact and so independent of how Spark divides the rows. The covariance of the distinct grid
vectors is added up in the tasks from integers centred at the rounded mean; the exact
remainder of the mean is taken out afterwards. Only a matrix of dimension x dimension numbers
reaches the driver, whatever the number of vectors.

There, eigenvectors in single precision are the start of a refinement by
matrix products in extended precision (Ogita and Aishima): each step corrects every
vector by its products with all others and doubles the number of right digits. Where eigenvalues
lie too close together for the division by their distance, the step leaves their vectors as they
are, and a small eigenproblem in the space that they span turns them into place.

Rows whose vector is NULL, empty or has a NULL or non-finite entry are dropped, as are entries
beyond ``GREATEST`` and vectors of another length than most distinct ones (ties: the greater
length). Directions without variance make no components, so an empty table or a single distinct
vector gives no rows. Repeated rows each get their own, with the same values; a NULL id stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shipping import ship_library
from ledgerline.llm.tables import staged

STEPS = 64
#: Added to every grid value.
OFFSET = 1_000_000
GREATEST = float(1 << 25)
#: Share of the whole variance below which a direction has none.
NO_VARIANCE = 1e-14
MOST_REFINEMENTS = 12
#: Eigenvalues are apart when their distance is so many times the root of the vectors' error:
#: a step squares error / distance, which must leave less than the error.
CLEAR = 2
WHITENED_COLUMNS = ("component int, n long, deviation decimal(38,0), whitened double, explained double, "
                    "identity_error double")


def grid(vector: Column) -> Column:
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS) + OFFSET)


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    good = F.forall(vector, lambda entry: F.coalesce(F.abs(entry) <= GREATEST, F.lit(False)))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def _slices(matrix: np.ndarray, axis: int, bits: int) -> list[np.ndarray]:
    """Double matrices that add up to ``matrix``, each with so few bits that their products are exact."""
    parts = []
    for _ in range(3):
        top = np.abs(matrix).max(axis=axis, keepdims=True)
        unit = np.exp2(np.ceil(np.log2(np.where(top > 0, top, 1))) - bits)
        parts.append((np.rint(matrix / unit) * unit).astype(np.float64))
        matrix = matrix - parts[-1]
    return parts


def extended_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product in extended precision, made of fast products in double precision."""
    bits = (53 - math.ceil(math.log2(len(b) + 1))) // 2
    left, right = _slices(a, 1, bits), _slices(b, 0, bits)
    return sum((left[i] @ right[k - i]).astype(np.longdouble) for k in (2, 1, 0) for i in range(k + 1))


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = np.abs(matrix).max() or np.longdouble(1)
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(MOST_REFINEMENTS):
        loss = one - extended_product(x.T, x)
        product = extended_product(x.T, extended_product(a, x))
        values = np.diag(product) / (1 - np.diag(loss))
        beside = product - np.diag(np.diag(product))
        blur = np.sqrt((beside ** 2).sum()) + np.abs(values).max() * np.sqrt((loss ** 2).sum())
        order = np.argsort(values)
        cluster = np.zeros(len(a), int)
        cluster[order[1:]] = np.cumsum(np.diff(values[order]) > CLEAR * np.sqrt(blur))
        near = cluster[None, :] == cluster[:, None]
        distance = np.where(near, 1, values[None, :] - values[:, None])
        change = np.where(near, loss / 2, (product + values[None, :] * loss) / distance)
        x = x + extended_product(x, change)
        turned = [_turned(a, x, np.flatnonzero(cluster == c)) for c in np.flatnonzero(np.bincount(cluster) > 1)]
        if not any(turned) and np.abs(change).max() < 1e-17:
            break
    values = (x * extended_product(a, x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _turned(a: np.ndarray, x: np.ndarray, group: np.ndarray) -> bool:
    """Solve a group of close eigenvalues in the space of its vectors; tells whether these moved visibly."""
    inner = extended_product(x[:, group].T, extended_product(a, x[:, group]))
    inner -= np.eye(len(group)) * np.diag(inner).mean()
    beside = np.abs(inner - np.diag(np.diag(inner))).max()
    if beside < 1e-18:
        return False
    x[:, group] = extended_product(x[:, group], np.linalg.eigh((inner / np.abs(inner).max()).astype(np.float64))[1])
    return bool(beside > 1e-17)


@dataclass
class Whitening:
    """Mean and projection; ``centre`` is the rounded mean and ``rest`` the sum of what it leaves of n vectors."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def apply(self, offsets: np.ndarray) -> np.ndarray:
        return (offsets - self.rest / self.n) @ self.projection

    def deviations(self, offsets: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n * x - sum of all x) squared, exactly."""
        most = self.n * int(np.abs(offsets).max(initial=0)) + int(np.abs(self.rest).max())
        if most >= 1 << 52 or len(self.rest) > 1 << 10:
            far = offsets.astype(object) * self.n - self.rest.astype(object)
            return (far ** 2).sum(axis=1).tolist()
        far = np.abs(offsets * self.n - self.rest)
        high, low = far >> 26, far & ((1 << 26) - 1)
        squares = [(p * q).sum(axis=1).tolist() for p, q in ((high, high), (high, low), (low, low))]
        return [(hh << 52) + (hl << 27) + ll for hh, hl, ll in zip(*squares)]


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _added_up(vectors: DataFrame, products, width: int) -> np.ndarray:
    """The sum over all vectors (x) of the matrices that ``products`` makes of blocks of them.

    A task sends one row for each matrix row; each is then added up across the tasks.
    """
    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                block = products(batch["x"])
                total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["line", "sums"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch["line"].to_pylist(), _matrix(batch["sums"], width)):
                lines[line] = lines.get(line, 0) + sums
        yield pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int64()), pa.array(
            list(lines.values()), pa.list_(pa.float64()))], ["line", "sums"])

    schema = "line long, sums array<double>"
    rows = vectors.select("x").mapInArrow(in_task, schema).repartition("line").mapInArrow(across, schema).collect()
    return np.array([r["sums"] for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, dimension: int, most: int) -> Whitening:
    """Learn from a written table of distinct grid vectors ``x`` the first ``most`` components."""
    totals = (vectors.select(F.posexplode("x").alias("place", "value")).groupBy("place")
              .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("place").collect())
    n = totals[0]["n"]
    centre = np.array([round(t["total"] / n) for t in totals])
    rest = np.array([t["total"] - n * int(c) for t, c in zip(totals, centre)])

    def products(column: pa.Array) -> np.ndarray:
        offsets = (_matrix(column, dimension) - centre).astype(np.float64)
        return offsets.T @ offsets

    gram = _added_up(vectors, products, dimension).astype(np.longdouble)
    mean = rest.astype(np.longdouble) / n
    covariance = gram / n - np.outer(mean, mean)
    values, directions = refined_eigenvectors(covariance)
    whole = np.trace(covariance)
    values = values[:most][values[:most] > NO_VARIANCE * whole]
    return Whitening(n, centre, rest, (directions[:, :len(values)] / np.sqrt(values)).astype(np.float64),
                     (values / whole).astype(np.float64))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    dimension, width = fitted.projection.shape

    def products(column: pa.Array) -> np.ndarray:
        values = fitted.apply(_matrix(column, dimension) - fitted.centre)
        return np.vstack([values.T @ values, values.sum(axis=0)])

    sums = _added_up(vectors, products, width) / fitted.n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(width)).max())


def whiten(rows: DataFrame, ident: str, vector: str, most: int = 16) -> DataFrame:
    """For every usable row and component: ident and ``WHITENED_COLUMNS``."""
    ship_library()
    schema = f"`{ident}` {rows.schema[ident].dataType.simpleString()}, {WHITENED_COLUMNS}"
    found = rows.where(usable(F.col(vector))).select(F.col(ident).alias("id"), grid(F.col(vector)).alias("x"))
    distinct = staged(found.select("x").distinct(), "whitening-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    dimension = lengths["size"]
    distinct = distinct.where(F.size("x") == dimension)
    fitted = fit_whitening(distinct, dimension, most)
    width = len(fitted.explained)
    if not width:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, fitted)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.num_rows
            offsets = _matrix(batch["x"], dimension) - fitted.centre
            each = pa.array(np.repeat(np.arange(count), width))
            far = pa.array(fitted.deviations(offsets), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                pa.array(np.full(count * width, fitted.n)), far.take(each), pa.array(fitted.apply(offsets).ravel()),
                pa.array(np.tile(fitted.explained, count)), pa.array(np.full(count * width, error))],
                [ident, *(field.split()[0] for field in WHITENED_COLUMNS.split(", "))])

    return found.where(F.size("x") == dimension).mapInArrow(transform, schema)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding.

    A deviation too great for a long is NULL.
    """
    whitened = whiten(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
