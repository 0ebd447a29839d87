"""Linear models fitted from distributed moment aggregates.

A least-squares or elastic-net fit needs only XᵀX, Xᵀy, yᵀy and n. Spark
computes them for any number of groups in one aggregate (partial sums per
task, merged after the shuffle), so only a terms x terms summary per group
reaches the driver, whatever the row count. The small solves run there with
NumPy; scoring is a Column expression over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import re

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


@dataclass
class Moments:
    """Sufficient statistics of one group: X'X, X'y, y'y, sum(y) and n."""

    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    ysum: float
    n: int

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.xtx + other.xtx, self.xty + other.xty, self.yty + other.yty,
                       self.ysum + other.ysum, self.n + other.n)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.xtx - other.xtx, self.xty - other.xty, self.yty - other.yty,
                       self.ysum - other.ysum, self.n - other.n)


def _term(t: str) -> Column:
    return F.lit(1.0) if t == "const" else F.col(t)


def _add_products(n_keys: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over one task's rows: for each value of the first ``n_keys`` columns the sums of all
    products of two other columns, as a flat matrix."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, fields = {}, []
        for b in batches:
            fields = [b.schema.field(i) for i in range(n_keys)]
            if any(c.null_count for c in b.columns[n_keys:]):
                raise ValueError("terms and target must not be NULL")
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns[n_keys:]])
            code = np.zeros(len(x), dtype=np.int64)
            for c in b.columns[:n_keys]:
                d = c.dictionary_encode(null_encoding="encode")
                code = code * len(d.dictionary) + d.indices.to_numpy()
            _, first, size = np.unique(code, return_index=True, return_counts=True)
            groups = np.split(np.argsort(code, kind="stable"), np.cumsum(size)[:-1]) if len(x) else []
            for at, rows in zip(first, groups):
                key = tuple(c[int(at)].as_py() for c in b.columns[:n_keys])
                part = x if len(groups) == 1 else x[rows]
                sums[key] = sums.get(key, 0.0) + part.T @ part
        if sums:
            keys = [pa.array([k[i] for k in sums], f.type) for i, f in enumerate(fields)]
            flat = pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*keys, flat], names=[*(f.name for f in fields), "__sums"])
    return add_up


def product_parts(df: DataFrame, cols: list[Column], by: list[str]) -> DataFrame:
    """For each task and group one row: the group's keys and the sums of all products of
    two ``cols`` over the task's rows."""
    rows = df.select(*by, *[c.cast("double").alias(f"__x{i}") for i, c in enumerate(cols)])
    schema = StructType([*(df.schema[c] for c in by), StructField("__sums", ArrayType(DoubleType()))])
    return rows.mapInArrow(_add_products(len(by)), schema)


def moments(df: DataFrame, y: str, terms: list[str], by: list[str] | None = None
            ) -> dict[tuple, Moments]:
    """Moments per group (key tuple -> Moments) from one pass over the rows.

    Each task multiplies its rows' matrix with itself; Spark adds up the tasks' small
    matrices (one of (p+2) x (p+2) sums per group, whatever the rows). NULL in a term or
    the target is an error."""
    by = list(by or [])
    cols = [_term(t) for t in terms] + [F.col(y), F.lit(1.0)]
    k, p = len(cols), len(terms)
    # MLlib's Summarizer adds up vectors.
    total = Summarizer.metrics("sum").summary(array_to_vector("__sums")).alias("__s")
    out = {}
    for row in product_parts(df, cols, by).groupBy(*by).agg(total).collect():
        full = row["__s"]["sum"].toArray().reshape(k, k)
        out[tuple(row[c] for c in by)] = Moments(full[:p, :p], full[:p, p], float(full[p, p]), float(full[p, p + 1]),
                                                 round(full[p + 1, p + 1]))
    return out


# ------------------------------------------------------------------ solves

def ols_solve(m: Moments) -> np.ndarray:
    """Least-squares coefficients from moments; the minimum-norm solution
    when the terms are linearly dependent.

    The rank is judged on the system scaled to unit column norms, so large
    (yards) and small (ratios) features are treated alike. A full-rank system
    is solved on that scale; a deficient one takes the pseudo-inverse on the
    original scale, where the minimum norm is defined."""
    d = np.sqrt(np.clip(np.diag(m.xtx), 0.0, None))
    nz = d > 0
    d_safe = np.where(nz, d, 1.0)
    a = m.xtx / np.outer(d_safe, d_safe)
    w = np.linalg.eigvalsh(a)
    rank = int(np.sum(w > max(w.max(), 0.0) * 1e-12)) if w.size else 0
    if rank == len(d) and nz.all():
        return np.linalg.solve(a, m.xty / d_safe) / d_safe
    w2, v2 = np.linalg.eigh(m.xtx)
    order = np.argsort(w2)[::-1][:rank]
    v_k, w_k = v2[:, order], w2[order]
    return (v_k / w_k) @ v_k.T @ m.xty


def xtx_inverse(m: Moments) -> np.ndarray:
    """(X'X)^-1, or its pseudo-inverse when singular."""
    w, v = np.linalg.eigh(m.xtx)
    keep = w > w.max() * 1e-13
    return (v[:, keep] / w[keep]) @ v[:, keep].T


def enet_objective(m: Moments, beta: np.ndarray, alpha: float, l1: float = 0.5) -> float:
    rss = m.yty - 2 * beta @ m.xty + beta @ m.xtx @ beta
    return rss / (2 * m.n) + alpha * (l1 * np.abs(beta).sum() + (1 - l1) / 2 * (beta @ beta))


def enet_solve(m: Moments, alpha: float, l1: float = 0.5) -> np.ndarray:
    """Minimise RSS/(2n) + alpha*(l1*|b|_1 + (1-l1)/2*|b|^2) over all terms,
    each penalised, features unscaled.

    With G = X'X/n and c = X'y/n this is ½b'(G + alpha(1-l1)I)b - c'b +
    alpha*l1*|b|_1, strictly convex when l1 < 1. It is solved exactly by
    feature-sign search (Lee, Battle, Raina and Ng, 2007): an active-set
    method that guesses the signs of the non-zero terms, solves the
    resulting linear system and moves along the segment to it, stopping at
    sign changes; it ends after finitely many steps at the point satisfying
    the optimality conditions."""
    g = m.xtx / m.n
    c = m.xty / m.n
    lam1 = alpha * l1
    a_mat = g + alpha * (1.0 - l1) * np.eye(len(c))
    return feature_sign_search(a_mat, c, lam1)


def _l1_objective(a_mat, c, lam1, b):
    return 0.5 * b @ a_mat @ b - c @ b + lam1 * np.abs(b).sum()


def feature_sign_search(a_mat: np.ndarray, c: np.ndarray, lam1: float,
                        max_iter: int = 1000) -> np.ndarray:
    """Exact minimiser of ½b'Ab - c'b + lam1*|b|_1 for positive definite A."""
    p = len(c)
    beta = np.zeros(p)
    theta = np.zeros(p)
    scale = max(1.0, np.abs(c).max(), lam1)
    tol = 1e-12 * scale
    for _ in range(max_iter):
        grad = a_mat @ beta - c
        zero = beta == 0
        viol = np.where(zero, np.abs(grad) - lam1, -np.inf)
        j = int(np.argmax(viol))
        if viol[j] <= tol:
            break
        theta[j] = -np.sign(grad[j])
        for _ in range(max_iter):
            act = np.where((beta != 0) | (theta != 0))[0]
            new_act = np.linalg.solve(a_mat[np.ix_(act, act)], c[act] - lam1 * theta[act])
            # Move from the current point toward the new one, stopping at the
            # best of the end point and every sign change on the way.
            cur = beta[act]
            cands = [new_act]
            for k in range(len(act)):
                if cur[k] != 0 and np.sign(new_act[k]) != np.sign(cur[k]):
                    t = cur[k] / (cur[k] - new_act[k])
                    pt = cur + t * (new_act - cur)
                    pt[k] = 0.0
                    cands.append(pt)
            best, best_val = None, np.inf
            for cand in cands:
                trial = beta.copy()
                trial[act] = cand
                val = _l1_objective(a_mat, c, lam1, trial)
                if val < best_val:
                    best, best_val = trial, val
            beta = best
            beta[np.abs(beta) < 1e-300] = 0.0
            theta = np.sign(beta)
            grad = a_mat @ beta - c
            nz = beta != 0
            if np.all(np.abs(grad[nz] + lam1 * theta[nz]) <= tol * 10):
                break
    return beta


def linear_predictor(coefs: dict[str, float]) -> Column:
    """Σ coef * term as a Column (terms are column names; 'const' is 1)."""
    expr = None
    for term, b in coefs.items():
        part = F.lit(float(b)) * (F.lit(1.0) if term == "const" else F.col(term))
        expr = part if expr is None else expr + part
    return expr if expr is not None else F.lit(0.0)


def quadratic_form(terms: list[str], a: np.ndarray) -> Column:
    """x' A x as a Column over the term columns ('const' is 1)."""
    xs = [F.lit(1.0) if t == "const" else F.col(t) for t in terms]
    expr = None
    p = len(terms)
    for i in range(p):
        for j in range(i, p):
            w = a[i, j] if i == j else 2.0 * a[i, j]
            if w == 0.0:
                continue
            part = F.lit(float(w)) * xs[i] * xs[j]
            expr = part if expr is None else expr + part
    return expr if expr is not None else F.lit(0.0)


# ------------------------------------------------------------------ logit

@dataclass
class LogitFit:
    coef: np.ndarray
    std_err: np.ndarray
    converged: bool
    loglik: float


def fit_logit(df: DataFrame, label: str, terms: list[str], max_iter: int = 50,
              tol: float = 1e-9) -> LogitFit:
    """Unpenalised logistic regression by iteratively reweighted least squares
    (Spark ML's binomial generalised linear model with the logit link). Each
    iteration is one distributed tree aggregate of X'WX and X'Wz over the rows
    as they lie; the coefficients travel with the task closures, so no code is
    generated per iteration. Standard errors are the square roots of the
    diagonal of the inverse information at the maximum.

    ``converged`` is false when the maximum is not finite (separation): the
    fitted probabilities reach 0 and 1 (zero deviance), the estimates keep
    growing until the iterations run out, or the weighted system turns
    singular."""
    p = len(terms)
    # The constant is fitted as the model's intercept (Spark lists its
    # standard error last); the other terms are the feature vector.
    slopes = [t for t in terms if t != "const"]
    intercept = len(slopes) < p
    rows = df.select(array_to_vector(F.array(*[F.col(t).cast("double") for t in slopes]))
                     .alias("__features"), F.col(label).cast("double").alias("__label"))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", fitIntercept=intercept,
                                      regParam=0.0, maxIter=max_iter, tol=tol,
                                      featuresCol="__features", labelCol="__label")
    failed = LogitFit(np.full(p, np.nan), np.full(p, np.nan), False, float("nan"))
    try:
        model = glr.fit(rows)
        summary = model.summary
        fitted = dict(zip(slopes, model.coefficients.toArray()))
        errors = list(summary.coefficientStandardErrors)
        fitted_se = dict(zip(slopes, errors))
        if intercept:
            fitted["const"], fitted_se["const"] = model.intercept, errors[-1]
        iterations = summary.numIterations
        # Binary labels: the saturated log-likelihood is 0, so deviance = -2 loglik.
        loglik = -0.5 * float(summary.deviance)
    except (Py4JJavaError, PySparkException) as e:
        # Only a singular weighted system means separation; any other error is real.
        if not re.search("singular", f"{e}", re.IGNORECASE):
            raise
        return failed
    coef = np.array([fitted[t] for t in terms], dtype=float)
    std_err = np.array([fitted_se[t] for t in terms], dtype=float)
    converged = (iterations < max_iter and loglik < -1e-8 and np.all(np.isfinite(coef))
                 and np.all(np.isfinite(std_err)) and np.abs(coef).max() < 1e8)
    return LogitFit(coef, std_err, bool(converged), loglik)
