import pytest

import corpus_pipeline as pipeline


def text(name):
    return " ".join(f"{name}{k}" for k in range(60))


@pytest.fixture
def left(spark, tmp_path):
    """Ids and texts that a stage leaves of rows, with a benchmark of one item."""
    item = spark.createDataFrame([(1, text("item"))], "item_id long, text string")
    item.write.parquet(str(tmp_path / "benchmark.parquet"))

    def run(stage, rows):
        rows = [(i, t, f"site{k}", len(t)) for k, (i, t) in enumerate(rows)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in got.collect()), key=str)

    return run


def test_quality_is_judged_by_row(left):
    rows = [(None, text("a")), (None, "short"), (1, text("b")), (1, "short"), (1, text("b"))]
    assert left(pipeline.drop_low_quality, rows) == sorted([rows[0], rows[2], rows[4]], key=str)


def test_lines_are_removed_from_every_row(left):
    rows = [(None if k % 2 else k % 4, f"{text(f'own{k}x')}\nMenu") for k in range(12)]
    assert left(pipeline.drop_boilerplate_lines, rows) == sorted(((i, t[:-5]) for i, t in rows), key=str)


def test_one_row_of_each_group_stays(left):
    rows = [(None, text("a")), (2, text("a")), (2, text("b")), (1, text("a")), (1, text("a")), (1, text("c")), (None, text("d")), (None, text("d"))]
    want = [(1, text("a")), (2, text("b")), (1, text("c")), (None, text("d"))]
    assert left(pipeline.drop_near_duplicates, rows) == sorted(want, key=str)


def test_leaks_are_dropped_by_row(left):
    rows = [(None, text("a")), (None, text("item")), (1, text("b")), (1, f"x {text('item')} y"), (2, text("item"))]
    assert left(pipeline.drop_benchmark_leaks, rows) == sorted([rows[0], rows[2]], key=str)
