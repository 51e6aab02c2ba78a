"""Counts, fits and predictions that read each row once give what copies of the rows would."""

import random

from pyspark.sql import functions as F

from wideml.operators.chi_square import value_counts
from wideml.operators.naive_bayes import fit_naive_bayes, predict_naive_bayes, predict_with_all


def made_up_rows(spark):
    """Numbers made up for the test; each row trains some of three models."""
    rng = random.Random(3)
    rows = [(k, rng.randrange(3), float(rng.randrange(5)), rng.random(), [m for m in range(3) if rng.random() < 0.6]) for k in range(400)]
    return spark.createDataFrame(rows, "k long, cls int, a double, b double, models array<int>")


def test_values_are_counted_across_tasks(spark):
    rows = made_up_rows(spark).repartition(5).withColumn("name", F.col("cls").cast("string"))
    got = {(r.feature, r.value, r.cls): r.observed for r in value_counts(rows, ["a", "b"], "name").collect()}
    expected = {(f, r[f], r.name): 0 for r in rows.collect() for f in ("a", "b")}
    for r in rows.collect():
        for f in ("a", "b"):
            expected[f, r[f], r.name] += 1
    assert got == expected


def test_naive_bayes_without_copies_of_rows(spark):
    rows = made_up_rows(spark)
    copies = rows.select("*", F.explode("models").alias("model"))
    usual = fit_naive_bayes(copies, ["model"], "cls", ["a", "b"], 3)
    members = F.transform("models", lambda m: F.struct(m.alias("model")))
    models = fit_naive_bayes(rows, ["model"], "cls", ["a", "b"], 3, members=members)
    assert set(models.table) == set(usual.table) == {(0,), (1,), (2,)}
    for key, parts in usual.table.items():
        assert all(abs(p - q).max() < 1e-12 for p, q in zip(parts, models.table[key]))
    everywhere = rows.select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("model"))
    expected = predict_naive_bayes(everywhere, models).select("model", "k", "nb_prediction")
    assert sorted(predict_with_all(rows, models, ["k"]).collect()) == sorted(expected.collect())
