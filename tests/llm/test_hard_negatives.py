import numpy as np
import pytest

from wideml.llm import hard_negatives
from wideml.llm.hard_negatives import exact_products, mine_hard_negatives, moduli

SCHEMA = "vec_id long, vector array<float>, label int, id string, score string, rank string"


def made_up_vectors(n=400, width=12):
    """Clustered vectors made up for the test, with repeated ones, so that scores tie."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(4, width))
    rows = []
    for k in range(n):
        label = int(rng.integers(4))
        vector = centres[label] * 0.4 + rng.normal(size=width) * 0.3 + 0.3
        rows.append((k, np.round(vector, 1 if k % 3 else 4).astype(np.float32).tolist(), label, "x", "x", "x"))
    return rows


def by_hand(rows, anchors):
    usable = {i: (np.floor(256 * np.array(v, np.float64)).astype(int), c) for i, v, c, *_ in rows
              if v is not None and c is not None and None not in v and np.isfinite(v).all()}
    out = []
    for a in anchors:
        if a not in usable:
            continue
        vector, label = usable[a]
        scored = sorted((-int(vector @ v), i, c) for i, (v, c) in usable.items() if i != a)
        for p, positive, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(i, -s) for s, i, c in scored if c != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(a, positive, k, i, -p, s) for k, (i, s) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("values", [1 << 18, 60])
def test_equals_sorting_all_scores(spark, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", values)
    monkeypatch.setattr(hard_negatives, "BLOCKS_AT_ONCE", 3)
    rows = made_up_vectors()
    rows += [(1000, None, 1, "x", "x", "x"), (1001, [1.0, None], 1, "x", "x", "x"), (1002, [float("nan")] * 12, 1, "x", "x", "x"),
             (1003, [float("-inf")] * 12, 2, "x", "x", "x"), (1004, [0.5] * 12, None, "x", "x", "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = mine_hard_negatives(table, table.where("vec_id % 20 = 0")).collect()
    expected = by_hand(rows, [r[0] for r in rows if r[0] % 20 == 0])
    assert sorted(map(tuple, got)) == expected and len(expected) > 200


@pytest.mark.parametrize("size,width", [(3, 64), (300, 64), (5000, 700), (100_000, 3)])
def test_products_are_exact(size, width):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (n, width)) for n in (40, 50))
    a[0], b[0] = size, -size
    assert (exact_products(a.astype(float), b.astype(float)) == a @ b.T).all()


def test_scores_beyond_exact_numbers_are_refused():
    with pytest.raises(ValueError, match="smaller scale"):
        moduli(64, 1e17)


def test_empty_tables_repeated_ids_and_ragged_vectors(spark):
    # Rows made up for the test: id 1 is there three times, and vectors differ in length.
    rows = [(1, [1.0], 0), (1, [1.0], 0), (1, [0.5], 1), (2, [1.0, 9.0], 0), (3, [0.5], 1), (3, [0.5], 1), (4, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int")
    got = sorted(map(tuple, mine_hard_negatives(table, table.where("vec_id = 1")).collect()))
    assert got == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 3, 65536, 32768)]
    assert mine_hard_negatives(table.where("false"), table).count() == 0
    assert mine_hard_negatives(table, table.where("false")).count() == 0
