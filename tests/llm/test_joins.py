import pytest

from wideml.llm import joins
from wideml.llm.joins import likely_members


@pytest.mark.parametrize("marks,most", [(1 << 26, 310), (1 << 15, 1000)])
def test_no_member_is_lost_and_few_others_stay(spark, monkeypatch, marks, most):
    monkeypatch.setattr(joins, "MARKS", marks)
    rows = spark.range(20_000).selectExpr("id - 10000 AS id", "cast(id AS string) AS text").union(spark.createDataFrame([(None, "x")], "id long, text string"))
    kept = likely_members(rows, rows.where("id % 67 = 0"), "id").collect()
    assert {r.id for r in kept} >= {k for k in range(-10_000, 10_000) if k % 67 == 0}
    assert len(kept) <= most and all(r.text == str(r.id + 10_000) for r in kept)


def test_without_members_or_rows_nothing_stays(spark):
    rows = spark.range(9)
    assert likely_members(rows, rows.where("false"), "id").count() == 0
    assert likely_members(rows.where("false"), rows, "id").count() == 0
