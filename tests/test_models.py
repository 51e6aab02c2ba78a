import numpy as np
import pytest

from wideml.operators import batched_logistic
from wideml.operators.batched_logistic import LogitSpec, fit_logistic_batch, score_logistic_batch


def newton_logistic(x, y, reg=0.0, iters=50):
    """Plain Newton reference: mean log-loss + reg/2 |w * sd|^2, intercept free."""
    n, d = x.shape
    sd = x.std(axis=0, ddof=1)
    z = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(d + 1)
    pen = np.concatenate([[0.0], reg * sd ** 2])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        g = z.T @ (p - y) / n + pen * w
        h = (z * (p * (1 - p))[:, None]).T @ z / n + np.diag(pen)
        w = w - np.linalg.solve(h, g)
    return w


def _data(spark, seed=5, n=600):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * np.array([1.0, 10.0, 0.1]) + np.array([0.0, 50.0, 1.0])
    logits = 0.8 * x[:, 0] - 0.05 * (x[:, 1] - 50) + 2.0 * (x[:, 2] - 1)
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double, y int")
    return df, x, y.astype(float)


def test_unpenalised_and_ridge_match_newton_reference(spark):
    df, x, y = _data(spark)
    specs = [LogitSpec(key=("none",), target="y", features=("a", "b", "c")),
             LogitSpec(key=("l2",), target="y", features=("a", "b", "c"), penalty="l2", reg=0.1)]
    fits = fit_logistic_batch(df, specs, "id")
    for fit, reg in zip(fits, (0.0, 0.1)):
        ref = newton_logistic(x, y, reg)
        assert not fit.separable
        assert fit.intercept == pytest.approx(ref[0], rel=1e-6, abs=1e-8)
        assert np.allclose(fit.coefficients, ref[1:], rtol=1e-6, atol=1e-8)


def test_lasso_satisfies_optimality_conditions(spark):
    df, x, y = _data(spark)
    reg = 0.05
    fit = fit_logistic_batch(df, [LogitSpec(key=(1,), target="y", features=("a", "b", "c"),
                                            penalty="l1", reg=reg)], "id")[0]
    sd = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(fit.intercept + x @ fit.coefficients)))
    grad = x.T @ (p - y) / len(y)  # gradient in original units
    assert abs(np.mean(p - y)) < 1e-8
    for j in range(3):
        if fit.coefficients[j] != 0:
            assert grad[j] == pytest.approx(-reg * sd[j] * np.sign(fit.coefficients[j]), abs=1e-7)
        else:
            assert abs(grad[j]) <= reg * sd[j] + 1e-9


def test_keyed_splits_and_scores(spark):
    df, _, _ = _data(spark)
    spec = LogitSpec(key=(1,), target="y", features=("a", "b", "c"), seed=123)
    fits = fit_logistic_batch(df, [spec], "id")
    scores = score_logistic_batch(df, fits, "id").groupBy("part").count().collect()
    counts = {r["part"]: r["count"] for r in scores}
    assert counts["train"] + counts["test"] == 600
    assert fits[0].rows == counts["train"]


@pytest.mark.parametrize("kind", ["complete", "on the edge"])
def test_separable_data_is_recognised(spark, kind):
    # Made up: b tells the classes apart, or, on the edge, only those rows where it isn't 0.
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=300), rng.integers(-1, 2, 300)])
    if kind == "complete":
        x[x[:, 1] == 0, 1] = 1
    y = np.where(x[:, 1] == 0, rng.random(300) < 1 / (1 + np.exp(-x[:, 0])), x[:, 1] > 0).astype(int)
    df = spark.createDataFrame([(k, float(a), float(b), int(t)) for k, ((a, b), t) in enumerate(zip(x, y))], "id bigint, a double, b double, y int")
    fit, ridge = fit_logistic_batch(df, [LogitSpec(key=(p,), target="y", features=("a", "b"), penalty=p, reg=1e-6) for p in ("none", "l2")], "id")
    assert fit.separable and not ridge.separable
    assert np.allclose([fit.intercept, *fit.coefficients], [ridge.intercept, *ridge.coefficients], rtol=1e-5, atol=1e-6)
    right = (fit.intercept + x @ fit.coefficients > 0) == (y == 1)
    assert right[x[:, 1] != 0].all()


def test_nearly_separable_data_has_a_maximum(spark):
    # Made up: one row of 400 lies on the wrong side.
    x = np.linspace(-2, 2, 400)
    y = (x > 0).astype(int)
    y[190] = 1
    df = spark.createDataFrame([(k, float(a), int(t)) for k, (a, t) in enumerate(zip(x, y))], "id bigint, a double, y int")
    fit = fit_logistic_batch(df, [LogitSpec(key=(1,), target="y", features=("a",))], "id")[0]
    assert not fit.separable
    p = 1 / (1 + np.exp(-(fit.intercept + x * fit.coefficients[0])))
    assert abs(np.sum(p - y)) < 1e-5 and abs(np.sum((p - y) * x)) < 1e-5


def test_sums_of_many_tasks_are_added_in_two_steps(spark, monkeypatch):
    df, _, _ = _data(spark)
    spec = LogitSpec(key=(1,), target="y", features=("a", "b", "c"))
    once = fit_logistic_batch(df, [spec], "id")[0]
    monkeypatch.setattr(batched_logistic, "FAN_IN", 2)
    twice = fit_logistic_batch(df, [spec], "id")[0]
    assert np.allclose(once.coefficients, twice.coefficients, rtol=1e-9)


def test_a_fit_without_an_end_is_an_error(spark, monkeypatch):
    df, _, _ = _data(spark)
    monkeypatch.setattr(batched_logistic, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic_batch(df, [LogitSpec(key=(1,), target="y", features=("a", "b", "c"))], "id")


@pytest.mark.parametrize("penalty", ["none", "l2", "l1"])
def test_one_class_needs_no_pass(spark, monkeypatch, penalty):
    monkeypatch.setattr(batched_logistic, "MAX_PASSES", 1)
    df = spark.createDataFrame([(k, float(k), 1) for k in range(9)], "id bigint, a double, y int")
    fit = fit_logistic_batch(df, [LogitSpec(key=(1,), target="y", features=("a",), penalty=penalty, reg=0.1)], "id")[0]
    assert fit.separable and fit.coefficients.tolist() == [0.0] and fit.intercept == pytest.approx(np.log(19))


@pytest.mark.parametrize("penalty", ["l2", "l1"])
def test_a_neighbours_weights_save_passes(spark, penalty):
    df, _, _ = _data(spark)
    strong, weak = (LogitSpec(key=(1,), target="y", features=("a", "b", "c"), penalty=penalty, reg=reg) for reg in (0.012, 0.01))
    cold = fit_logistic_batch(df, [weak], "id")[0]
    warm = fit_logistic_batch(df, [weak], "id", start=fit_logistic_batch(df, [strong], "id"))[0]
    assert warm.iterations < cold.iterations
    assert np.allclose([warm.intercept, *warm.coefficients], [cold.intercept, *cold.coefficients], atol=1e-8)
