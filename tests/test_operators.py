import numpy as np
import pytest
from pyspark.sql import functions as F

from wideml.operators import metrics
from wideml.operators.chi_square import chi2_survival, chi_square_tests
from wideml.operators.moments import FAN_IN, moments_by_group, principal_components
from wideml.operators.naive_bayes import fit_naive_bayes, predict_naive_bayes


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_small_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert metrics.auc_by(df, [], "s", "y").collect()[0]["auc"] == pytest.approx(0.875)


def test_auc_matches_rank_sum_across_bins(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        scores = np.round(rng.normal(size=400), 1)  # many ties
        labels = (rng.random(400) < 0.4).astype(int)
        rows += [(g, float(s), int(y)) for s, y in zip(scores, labels)]
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = {r["g"]: r["auc"] for r in metrics.auc_by(df, ["g"], "s", "y").collect()}
    for g in range(3):
        sub = [(s, y) for gg, s, y in rows if gg == g]
        assert got[g] == pytest.approx(brute_auc(*zip(*sub)), abs=1e-12)
    binned = {r["g"]: r["auc"] for r in
              metrics.auc_by(df, ["g"], "s", "y", bins=1000).collect()}
    for g in range(3):
        assert abs(binned[g] - got[g]) < 0.01


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, y int")
    assert metrics.auc_by(df, [], "s", "y").collect()[0]["auc"] is None


def brute_nb(x, y, k, xs):
    d = x.shape[1]
    n = len(y)
    prior = np.array([np.log((np.sum(y == c) + 1) / (n + k)) for c in range(k)])
    s = np.array([x[y == c].sum(axis=0) for c in range(k)])
    w = np.log(s + 1) - np.log(s.sum(axis=1, keepdims=True) + d)
    return np.argmax(prior + xs @ w.T, axis=1)


def test_naive_bayes_matches_brute_force_with_absent_class(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, size=(200, 4)).astype(float)
    y = rng.integers(0, 2, size=200)  # class 2 never trains
    rows = [(i, int(c), *map(float, v)) for i, (c, v) in enumerate(zip(y, x))]
    df = spark.createDataFrame(rows, "id int, c int, a double, b double, e double, f double")
    feats = ["a", "b", "e", "f"]
    model = fit_naive_bayes(df.withColumn("k", F.lit(1)), ["k"], "c", feats, 3)
    got = predict_naive_bayes(df.withColumn("k", F.lit(1)), model).orderBy("id").collect()
    expect = brute_nb(x, y, 3, x)
    assert [r["nb_prediction"] for r in got] == list(expect)


def test_naive_bayes_rejects_negative_features(spark):
    df = spark.createDataFrame([(0, 1.0), (1, -1.0)], "c int, a double").withColumn("k", F.lit(1))
    with pytest.raises(ValueError):
        fit_naive_bayes(df, ["k"], "c", ["a"], 2)


def test_naive_bayes_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 1.0)], "c int, a double").withColumn("k", F.lit(1))
    model = fit_naive_bayes(df, ["k"], "c", ["a"], 2)
    assert {r["nb_prediction"] for r in predict_naive_bayes(df, model).collect()} == {0}


def test_moments_correlation_and_pca(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) + 1000.0
    x[:, 3] = 5.0  # constant
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    mom = moments_by_group(df.repartition(4), ["a", "b", "c", "d"])[""]
    r = mom.correlation()
    assert np.allclose(r[:3, :3], np.corrcoef(x[:, :3].T), atol=1e-10)
    assert np.all(np.isnan(r[3]))
    assert np.allclose(mom.covariance(), np.cov(x.T), atol=1e-8)
    values, vectors = principal_components(np.cov(x[:, :3].T))
    ref_values = np.sort(np.linalg.eigvalsh(np.cov(x[:, :3].T)))[::-1]
    assert np.allclose(values, ref_values)
    for i in range(3):
        v = vectors[:, i]
        assert v[np.argmax(np.abs(v))] > 0
        assert np.isclose(np.linalg.norm(v), 1.0)


def brute_chi2(table):
    table = np.asarray(table, float)
    e = table.sum(axis=1, keepdims=True) * table.sum(axis=0, keepdims=True) / table.sum()
    return float(((table - e) ** 2 / e).sum())


def test_chi_square_statistic_and_p_value(spark):
    table = [[10, 0, 3], [2, 7, 8]]  # rows: values, columns: classes; one empty cell
    cells = [("t", float(v), c, n) for v, row in enumerate(table) for c, n in enumerate(row)]
    df = spark.createDataFrame(cells, "key string, value double, cls int, observed long")
    r = chi_square_tests(df, ["key"]).collect()[0]
    assert r["dof"] == 2
    assert r["statistic"] == pytest.approx(brute_chi2(table))
    assert r["p_value"] == pytest.approx(np.exp(-r["statistic"] / 2))  # exact for dof 2
    assert chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_survival(0.0, 3) == 1.0


def test_chi_square_constant_feature(spark):
    df = spark.createDataFrame([("t", 1.0, 0, 5), ("t", 1.0, 1, 3)],
                               "key string, value double, cls int, observed long")
    r = chi_square_tests(df, ["key"]).collect()[0]
    assert r["dof"] == 0 and r["statistic"] is None and r["p_value"] is None


def test_moments_merge_over_many_tasks(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(1000, 1, (600, 2))
    rows = [(str(k % 3), float(a), float(b)) for k, (a, b) in enumerate(x)]
    got = moments_by_group(spark.createDataFrame(rows, "g string, a double, b double").repartition(FAN_IN + 6), ["a", "b"], "g")
    for k in range(3):
        part = x[k::3]
        assert got[str(k)].n == len(part)
        assert np.allclose(got[str(k)].mean, part.mean(axis=0)) and np.allclose(got[str(k)].covariance(), np.cov(part.T))
