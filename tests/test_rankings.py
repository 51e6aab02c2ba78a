import pytest

from wideml.operators.label_index import label_index
from wideml.plans.conn_holdout import label_index_table, label_index_with_missing
from wideml.plans.ranking import feature_report, rank_features, survey_feature_report, survey_pearson_ranking
from wideml.plans.reports import conn_records_quarantine


@pytest.fixture(scope="module")
def table(spark):
    """Made up: ``same`` equals ``ill``, ``against`` is its opposite, ``twin`` and ``again`` tie, ``still`` never changes."""
    rows = [(k % 2, k % 2, 1 - k % 2, k % 4 // 2 + k % 2, k % 4 // 2 + k % 2, 7, int(k % 5 == 0)) for k in range(40)]
    return spark.createDataFrame(rows, "ill int, same int, against int, twin int, again int, still int, rare int")


FEATURES = ["same", "against", "twin", "again", "still", "ill"]


def ranks(df, target):
    return [(r.rank, r.feature) for r in sorted(df.where(f"target = '{target}'").collect(), key=lambda r: r.rank)]


def test_signed_and_absolute_order(table):
    signed = rank_features(table, ["ill"], FEATURES, k=3)
    assert ranks(signed, "ill") == [(1, "same"), (2, "again"), (3, "twin")]
    either = rank_features(table, ["ill"], FEATURES, k=3, absolute=True)
    assert ranks(either, "ill") == [(1, "against"), (2, "same"), (3, "again")]
    assert [round(r.score, 9) for r in sorted(either.collect(), key=lambda r: r.rank)][:2] == [-1.0, 1.0]


def test_chi_square_order_and_unknown_methods(table):
    # Both columns that decide ``ill`` have the same statistic, the number of rows.
    got = rank_features(table, ["ill"], FEATURES, method="chi-square", k=2).collect()
    assert sorted((r.rank, r.feature, round(r.score, 9)) for r in got) == [(1, "against", 40.0), (2, "same", 40.0)]
    with pytest.raises(ValueError, match="unknown"):
        rank_features(table, ["ill"], FEATURES, method="guess")


def test_rankings_side_by_side(table):
    got = {r.feature: (r.pearson_rank, r.absolute_rank, r.chi_square_rank) for r in
           feature_report(table, ["ill"], lambda target: [f for f in FEATURES if f != target], k=2).collect()}
    assert got == {"same": (1, 2, 2), "against": (None, 1, 1), "again": (2, None, None)}


def test_survey_report_agrees_with_the_ranking(spark, tables):
    report = survey_feature_report(spark, tables).collect()
    for column in ("pearson_rank", "absolute_rank", "chi_square_rank"):
        placed = [(r.target, r[column]) for r in report if r[column]]
        assert len(placed) == len(set(placed)) and {k for _, k in placed} == set(range(1, 11))
    expected = {(r.target, r.rank, r.feature) for r in survey_pearson_ranking(spark, tables).collect()}
    assert {(r.target, r.pearson_rank, r.feature) for r in report if r.pearson_rank} == expected


def test_missing_labels_share_the_last_index(spark):
    # Made up: two labels tie, and missing ones are the most frequent.
    df = spark.createDataFrame([(x,) for x in ["b", "a", None, None, None, "c", "c"]], "label string")
    assert [(r.label, r.records, r.label_index) for r in label_index(df, keep_missing=True).orderBy("label_index").collect()] == [
        ("c", 2, 0.0), ("a", 1, 1.0), ("b", 1, 2.0), (None, 3, 3.0)]
    assert label_index(df).where("label IS NULL").count() == 0


def test_connection_labels_with_missing_ones(spark, tables):
    got = {r.label: (r.records, r.label_index) for r in label_index_with_missing(spark, tables).collect()}
    missing = got.pop(None)
    assert got == {r.label: (r.records, r.label_index) for r in label_index_table(spark, tables).collect()}
    assert missing == (conn_records_quarantine(spark, tables).where("reason = 'bad_label'").count(), float(len(got)))
