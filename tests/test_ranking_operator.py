import random

import pytest
from pyspark.sql import functions as F

from wideml.operators.ranking import gains, with_positions, with_running_totals


@pytest.fixture(scope="module")
def rows():
    """Made up: one group holds two thirds of the rows, and most of its values are equal."""
    rng = random.Random(3)
    groups = ["large"] * 4000 + ["small"] * 300 + [None] * 50 + ["single"]
    return [(k, g, None if k % 97 == 0 else rng.choice([1.0, 1.0, 1.0, 2.5, rng.random()]), rng.randrange(5)) for k, g in enumerate(groups)]


def in_order(rows, group):
    return sorted((r for r in rows if r[1] == group), key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))


@pytest.mark.parametrize("partitions", [1, 40])
def test_positions_equal_a_sorted_list(spark, rows, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame(rows, "id long, g string, x double, n int").repartition(5)
        got = with_positions(df, ["g"], [F.desc_nulls_last("x"), F.asc("id")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert {(r.id, r.position) for r in got} == {(r[0], k) for g in {r[1] for r in rows} for k, r in enumerate(in_order(rows, g), 1)}


def test_running_totals_of_values(spark, rows):
    df = spark.createDataFrame(rows, "id long, g string, x double, n int")
    got = {r.id: (r.total, r.tens) for r in with_running_totals(
        df, ["g"], [F.desc_nulls_last("x"), F.asc("id")], {"total": F.col("n"), "tens": F.col("n") * 10}).collect()}
    for g in ("large", "small", None, "single"):
        total = 0
        for r in in_order(rows, g):
            assert got[r[0]] == (total, 10 * total)
            total += r[3]


def test_an_empty_table_stays_empty(spark):
    assert with_positions(spark.createDataFrame([], "g int, x int"), ["g"], [F.col("x")]).count() == 0


def test_gains_by_hand(spark):
    # Made up: seven people, risks falling with their number, two of them equal.
    people = [(1, "a", 0.9, 1), (2, "a", 0.8, 0), (3, "a", 0.8, 1), (4, "a", 0.5, 0), (5, "a", 0.4, 0), (6, "a", 0.2, 1), (7, "a", 0.1, 0), (8, "b", 0.3, 0)]
    got = gains(spark.createDataFrame(people, "id long, g string, risk double, sick int"), ["g"], "risk", "sick", "id", parts=3, part="third").collect()
    # Positions 1 and 2 are in the first third of seven, 3 and 4 in the second, 5 to 7 in the last.
    rows = [(r.g, r.third, r.rows, r.positives, round(r.mean_risk, 6), r.captured_share) for r in sorted(got, key=lambda r: (r.g, r.third))]
    assert rows == [("a", 1, 2, 1, 0.85, 1 / 3), ("a", 2, 2, 1, 0.65, 2 / 3), ("a", 3, 3, 1, 0.233333, 1.0), ("b", 3, 1, 0, 0.3, None)]
