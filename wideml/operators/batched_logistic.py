"""Many logistic regressions over the same rows, fitted together by Newton's method.

A sweep over targets, seeds, folds and penalty strengths asks for hundreds of
small logistic regressions over one table. Fitting them one at a time costs a
Spark job per optimiser step per model. Here every Newton iteration is one
pass over the rows for *all* models still improving: inside each task
(``mapInPandas``) numpy computes each model's log-loss, gradient and Hessian
over the task's rows; a grouped reduction sums the partial results per model;
the driver solves one small ``(d + 1) x (d + 1)`` system per model and sends
the new weights with the next pass. This is the division of work of Spark
ML's own logistic regression (distributed gradients, driver-side update),
with exact second-order steps so that about ten passes suffice.

Objective, as in Spark ML with ``standardization=True``: mean log-loss plus
``reg/2 * sum (w_j s_j)^2`` (``l2``) or ``reg * sum |w_j s_j|`` (``l1``), where
``s_j`` is the sample deviation of feature ``j`` over the model's rows and the
intercept is not penalised. Internally the features are centred and scaled by
``s_j``, which leaves the penalty a plain norm; features with zero deviation get
weight 0. L1 uses proximal Newton steps with coordinate descent on the
quadratic model, batched over models.

The likelihood of separable data has no maximum: it grows without end along
some direction. Each pass looks for such a direction. A model that has one is
marked ``separable`` and gets the ridge penalty ``VANISHING``, whose optimum is
finite, unique and close to the limit that ever smaller penalties lead to. If
all rows are of one class, the model is an intercept that says so.

Row membership: a model trains on all rows, or the train part of a keyed split
(``seed``), optionally without one cross-validation fold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideml.functions.split import TRAIN_SHARE_BUCKETS, fold_of, hash_bucket
from wideml.session import persisted

PARTITION_ROWS = 20_000
# Tasks whose sums are added together first.
FAN_IN = 64
# Far above what the fits need; reaching it is an error, not a result.
MAX_PASSES = 1000
# Standardised ridge penalty of separable models, and the share of a step that counts as none.
VANISHING = 1e-6
ON_THE_EDGE = 1e-6


@dataclass(frozen=True)
class LogitSpec:
    """One model: its target, features and training rows."""

    key: tuple
    target: str
    features: tuple[str, ...]
    seed: int | None = None  # None: all rows; else the train part of this seed's split
    exclude_fold: int | None = None  # drop this fold of the training rows
    penalty: str = "none"  # "none", "l2" or "l1"
    reg: float = 0.0
    # Optional (d x k) matrix: the model reads x @ projection instead of x.
    projection: np.ndarray | None = field(default=None, compare=False, hash=False)

    def width(self) -> int:
        return len(self.features) if self.projection is None else self.projection.shape[1]

    def design(self, pdf: pd.DataFrame, mask: np.ndarray) -> np.ndarray:
        x = pdf.loc[mask, list(self.features)].to_numpy(dtype=float)
        return x if self.projection is None else x @ self.projection


@dataclass
class LogitFit:
    spec: LogitSpec
    intercept: float
    coefficients: np.ndarray  # original units: per feature, or per projected column
    separable: bool  # no finite maximum; see the module's docstring
    iterations: int
    rows: int


def _member_columns(specs: Sequence[LogitSpec], key_col: str):
    seeds = sorted({s.seed for s in specs if s.seed is not None})
    cols = {}
    for seed in seeds:
        cols[f"_b{seed}"] = hash_bucket(F.lit(seed), F.col(key_col)).cast("int")
        cols[f"_f{seed}"] = fold_of(F.lit(seed), F.col(key_col))
    return cols


def _rows_mask(pdf: pd.DataFrame, spec: LogitSpec, part: str = "train") -> np.ndarray:
    """Rows of a batch used by a model: ``part`` is 'train', 'test' or 'fold'."""
    n = len(pdf)
    if spec.seed is None:
        return np.ones(n, dtype=bool) if part == "train" else np.zeros(n, dtype=bool)
    bucket = pdf[f"_b{spec.seed}"].to_numpy()
    train = bucket < TRAIN_SHARE_BUCKETS
    if part == "test":
        return ~train
    fold = pdf[f"_f{spec.seed}"].to_numpy()
    if part == "fold":
        return train & (fold == spec.exclude_fold)
    if spec.exclude_fold is not None:
        return train & (fold != spec.exclude_fold)
    return train


def _prepare(df: DataFrame, specs: Sequence[LogitSpec], key_col: str, columns: Sequence[str]):
    cols = _member_columns(specs, key_col)
    base = df.select(key_col, *[F.col(c).cast("double").alias(c) for c in columns])
    return base.withColumns(cols) if cols else base


_PARTIAL = "model int, slot int, n double, loss double, vec array<double>, mat array<double>, edge array<double>"
_COLUMNS = ["model", "slot", "n", "loss", "vec", "mat", "edge"]


@dataclass
class _Sums:
    """What one pass adds up for a model; ``edge`` holds maxima instead."""

    n: float
    loss: float
    vec: np.ndarray
    mat: np.ndarray
    edge: np.ndarray

    def plus(self, other: _Sums) -> _Sums:
        return _Sums(self.n + other.n, self.loss + other.loss, self.vec + other.vec, self.mat + other.mat, np.maximum(self.edge, other.edge))

    def row(self, model: int, slot: int) -> tuple:
        return model, slot, self.n, self.loss, self.vec.tolist(), self.mat.tolist(), self.edge.tolist()


def _pass(prepared: DataFrame, slots: int, specs: dict[int, LogitSpec],
          measure: Callable[[int, np.ndarray, np.ndarray], _Sums]) -> dict[int, _Sums]:
    """One pass over the rows: ``measure(model, x, y)`` of every model's rows, added up.

    Tasks add up their own rows. Their results are added by ``slots`` groups of
    tasks first, so that no task receives one from every partition.
    """
    def run(batches):
        from pyspark import TaskContext

        slot = TaskContext.get().partitionId() % slots
        sums: dict[int, _Sums] = {}
        for pdf in batches:
            for m, spec in specs.items():
                mask = _rows_mask(pdf, spec)
                if mask.any():
                    part = measure(m, spec.design(pdf, mask), pdf.loc[mask, spec.target].to_numpy(dtype=float))
                    sums[m] = sums[m].plus(part) if m in sums else part
        yield pd.DataFrame([part.row(m, slot) for m, part in sums.items()], columns=_COLUMNS)

    def added(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [_Sums(r.n, r.loss, r.vec, r.mat, r.edge) for r in pdf.itertuples()]
        return pd.DataFrame([reduce(_Sums.plus, parts).row(int(pdf["model"].iloc[0]), 0)], columns=_COLUMNS)

    partial = prepared.mapInPandas(run, _PARTIAL)
    if slots > 1:
        partial = partial.groupBy("model", "slot").applyInPandas(added, _PARTIAL)
    rows = partial.groupBy("model").applyInPandas(added, _PARTIAL).collect()
    return {r["model"]: _Sums(r["n"], r["loss"], *(np.array(r[c]) for c in ("vec", "mat", "edge"))) for r in rows}


def _moments(m: int, x: np.ndarray, y: np.ndarray) -> _Sums:
    """Row count, cases (as the loss), feature sums and sums of squares."""
    return _Sums(float(len(x)), float(y.sum()), x.sum(axis=0), (x * x).sum(axis=0), np.zeros(0))


def _packed(symmetric: np.ndarray) -> np.ndarray:
    """The upper half of a symmetric matrix, row by row."""
    return symmetric[np.triu_indices(len(symmetric))]


def _unpacked(half: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((width, width))
    out[np.triu_indices(width)] = half
    return out + np.triu(out, 1).T


@dataclass
class _State:
    """Where the fit of one model stands; weights are those of standardised features, intercept first."""

    mean: np.ndarray
    scale: np.ndarray
    penalty: str
    reg: float
    weights: np.ndarray
    step: np.ndarray  # the last step taken
    before: tuple[float, np.ndarray] | None = None  # objective and weights before it
    iterations: int = 0
    separable: bool = False
    done: bool = False

    def measure(self, x: np.ndarray, y: np.ndarray) -> _Sums:
        """Loss, gradient and Hessian, and how far the last step and the weights lead rows to their own side."""
        z = np.where(self.scale > 0, (x - self.mean) / np.where(self.scale > 0, self.scale, 1.0), 0.0)
        z = np.hstack([np.ones((len(z), 1)), z])
        eta, side = z @ self.weights, 2 * y - 1
        p = 1.0 / (1.0 + np.exp(-eta))
        along = side * (z @ self.step)
        return _Sums(float(len(z)), float(np.sum(np.logaddexp(0.0, eta) - y * eta)), z.T @ (p - y), _packed((z * (p * (1.0 - p))[:, None]).T @ z),
                     np.array([along.max(), (-along).max(), (-side * eta).max()]))

    def penalised(self, loss: float) -> float:
        w = self.weights[1:]
        return loss + {"l2": 0.5 * self.reg * float(w @ w), "l1": self.reg * float(np.abs(w).sum())}.get(self.penalty, 0.0)

    def is_separated(self, edge: np.ndarray) -> bool:
        """Whether the likelihood has no maximum: some direction leads no row away from its own side.

        That shows in the weights, once they put every row on its own side, or
        in a step that improves some rows and worsens none by more than rounding.
        """
        ahead, back, wrong = edge
        return self.penalty == "none" and bool(wrong < 0 or (ahead > 0 and back <= ON_THE_EDGE * ahead))

    def take(self, step: np.ndarray, objective: float, tol: float) -> None:
        self.before, self.step = (objective, self.weights), step
        self.weights = self.weights + step
        self.done = bool(np.max(np.abs(step)) < tol)

    def halve(self, tol: float) -> None:
        """Go back half of the last step, which went too far."""
        self.step = self.step * 0.5
        self.done = bool(np.max(np.abs(self.step)) < tol)
        self.weights = self.before[1] + (0 if self.done else self.step)


def _l1_steps(hs, gs, ws, regs, free, sweeps=500, tol=1e-13):
    """Proximal Newton directions for L1 models, batched over models.

    Minimises ``0.5 d'Hd + g'd + reg * sum_{j>=1} |w_j + d_j|`` by cyclic
    coordinate descent, all models at once (arrays padded to one width).
    """
    m, dim = gs.shape
    delta = np.zeros_like(gs)
    hd = np.zeros_like(gs)
    diag = np.einsum("mii->mi", hs)
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(dim):
            a = diag[:, j]
            ok = free[:, j] & (a > 0)
            b = gs[:, j] + hd[:, j] - a * delta[:, j]
            w = ws[:, j]
            if j == 0:
                u = w - b / np.where(a > 0, a, 1.0)
            else:
                t = a * w - b
                u = np.sign(t) * np.maximum(np.abs(t) - regs, 0.0) / np.where(a > 0, a, 1.0)
            new = np.where(ok, u - w, 0.0)
            change = new - delta[:, j]
            if np.any(change != 0):
                hd += hs[:, :, j] * change[:, None]
                delta[:, j] = new
                biggest = max(biggest, float(np.max(np.abs(change))))
        if biggest < tol:
            break
    return delta


def fit_logistic_batch(df: DataFrame, specs: Sequence[LogitSpec], key_col: str, tol: float = 1e-10,
                       start: Sequence[LogitFit] | None = None) -> list[LogitFit]:
    """Fit every model of ``specs`` over ``df``; results in ``specs`` order.

    ``start`` may hold fits of similar models, in the same order, whose weights
    the search begins with. ``df`` is read twice, so persist it if that is costly. Raises if a fit
    doesn't converge.
    """
    specs = list(specs)
    if not specs:
        return []
    columns = sorted({c for s in specs for c in (*s.features, s.target)})
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // PARTITION_ROWS)
    with persisted(_prepare(df, specs, key_col, columns).repartition(parts, key_col)) as prepared:
        return _fit(prepared, -(-parts // FAN_IN), specs, tol, start)


def _newton_step(state: _State, sums: _Sums, free: np.ndarray) -> np.ndarray:
    """The step of a plain or ridge model."""
    reg = np.zeros(len(free))
    if state.penalty == "l2":
        reg[1:] = state.reg
    a = (_unpacked(sums.mat, len(free)) / sums.n + np.diag(reg))[np.ix_(free, free)] + 1e-12 * np.eye(int(free.sum()))
    b = (sums.vec / sums.n + reg * state.weights)[free]
    step = np.zeros(len(free))
    try:
        step[free] = -np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        step[free] = -np.linalg.lstsq(a, b, rcond=None)[0]
    return step


def _lasso_steps(states: list[_State], sums: list[_Sums], free: list[np.ndarray]) -> list[np.ndarray]:
    """The steps of L1 models, found together in arrays padded to one width."""
    count, width = len(states), max(map(len, free))
    hs, gs, ws, fr = np.zeros((count, width, width)), np.zeros((count, width)), np.zeros((count, width)), np.zeros((count, width), dtype=bool)
    for i, (state, part, own) in enumerate(zip(states, sums, free)):
        d = len(own)
        hs[i, :d, :d], gs[i, :d], ws[i, :d], fr[i, :d] = _unpacked(part.mat, d) / part.n, part.vec / part.n, state.weights, own
    steps = _l1_steps(hs, gs, ws, np.array([s.reg for s in states]), fr)
    return [step[: len(own)] for step, own in zip(steps, free)]


def _fit(prepared: DataFrame, slots: int, specs: list[LogitSpec], tol: float, start: Sequence[LogitFit] | None) -> list[LogitFit]:
    moments = _pass(prepared, slots, dict(enumerate(specs)), _moments)
    states = {}
    for m, spec in enumerate(specs):
        width = spec.width()
        n, s, q = (moments[m].n, moments[m].vec, moments[m].mat) if m in moments else (0.0, np.zeros(width), np.zeros(width))
        mean = s / max(n, 1)
        scale = np.sqrt(np.maximum((q - n * mean * mean) / max(n - 1, 1), 0.0))
        scale[scale < 1e-12 * np.maximum(1.0, np.abs(mean))] = 0.0
        states[m] = _State(mean, scale, spec.penalty, spec.reg, np.zeros(width + 1), np.zeros(width + 1), done=n == 0)
        if start:
            states[m].weights = np.append(start[m].intercept + start[m].coefficients @ mean, start[m].coefficients * scale)
        if n and moments[m].loss in (0, n):  # no penalty holds the intercept of a single class
            states[m].weights = np.zeros(width + 1)
            states[m].weights[0] = np.log((moments[m].loss + 0.5) / (n - moments[m].loss + 0.5))
            states[m].separable = states[m].done = True
    for _ in range(MAX_PASSES):
        active = {m: s for m, s in states.items() if not s.done}
        if not active:
            break
        sums = _pass(prepared, slots, {m: specs[m] for m in active}, lambda m, x, y: active[m].measure(x, y))
        lasso = []
        for m, state in active.items():
            if state.is_separated(sums[m].edge):
                state.separable, state.penalty, state.reg, state.before = True, "l2", VANISHING, None
            objective = state.penalised(sums[m].loss / sums[m].n)
            if state.before and objective > state.before[0] + 1e-12 * max(1.0, abs(state.before[0])):
                state.halve(tol)
                continue
            state.iterations += 1
            free = np.append(True, state.scale > 0)
            if state.penalty == "l1":
                lasso.append((state, sums[m], free, objective))
            else:
                state.take(_newton_step(state, sums[m], free), objective, tol)
        if lasso:
            for (state, _, _, objective), step in zip(lasso, _lasso_steps(*(list(c) for c in list(zip(*lasso))[:3]))):
                state.take(step, objective, tol)
    else:
        raise RuntimeError(f"{sum(not s.done for s in states.values())} logistic fits did not converge in {MAX_PASSES} passes")
    fits = []
    for m, spec in enumerate(specs):
        state = states[m]
        coefficients = np.where(state.scale > 0, state.weights[1:] / np.where(state.scale > 0, state.scale, 1.0), 0.0)
        intercept = float(state.weights[0] - coefficients @ state.mean)
        fits.append(LogitFit(spec, intercept, coefficients, state.separable, state.iterations, int(moments[m].n) if m in moments else 0))
    return fits


def score_logistic_batch(df: DataFrame, fits: Sequence[LogitFit], key_col: str,
                         parts: Sequence[str] = ("train", "test")) -> DataFrame:
    """Margins of every fitted model on its rows: ``model, part, key, margin, label``.

    ``parts`` picks the rows: 'train' (the model's training rows), 'test'
    (the test part of its split) or 'fold' (its held-out fold).
    """
    fits = list(fits)
    specs = [f.spec for f in fits]
    columns = sorted({c for s in specs for c in (*s.features, s.target)})
    prepared = _prepare(df, specs, key_col, columns)
    params = [(f.spec, f.intercept, f.coefficients) for f in fits]

    def run(batches):
        for pdf in batches:
            out = []
            for m, (spec, b, w) in enumerate(params):
                for part in parts:
                    mask = _rows_mask(pdf, spec, part)
                    if not mask.any():
                        continue
                    margin = b + spec.design(pdf, mask) @ w
                    y = pdf.loc[mask, spec.target].to_numpy().astype(int)
                    out.append(pd.DataFrame({"model": m, "part": part, "key": pdf.loc[mask, key_col].to_numpy(),
                                             "margin": margin, "label": y}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return prepared.mapInPandas(run, "model int, part string, key long, margin double, label int")
