import random

import numpy as np

from wideml.llm.periodic_runs import collapse_runs, longest_run, scan


def all_runs(words):
    """Every run by trying every period at every place."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(5)
    texts = []
    for k in range(300):
        words = [rng.choice("abcdefgh"[: 1 + k % 8]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            unit = [rng.choice("abcxyz") for _ in range(rng.randrange(1, 9))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = unit * rng.randrange(2, 7) + unit[: rng.randrange(len(unit))]
        texts.append(words)
    doubling = [0]
    while len(doubling) < 4096:  # a sequence without any run, on which sums of powers of two collide
        doubling += [1 - x for x in doubling]
    return [*texts, [str(x) for x in doubling], ["x"] * 5000, ["x", "y", "y"] * 900 + ["z"] + ["y", "x"] * 700]


def test_equals_trying_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, " \n".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    rows = collapse_runs(docs).withColumn("longest", longest_run()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        expected = all_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        repeated = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert row.n_words == len(words)
        best = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert (tuple(row.longest) if row.longest else None) == best


def test_long_texts_of_one_word_and_of_long_periods():
    n = 400_000
    assert scan(np.zeros(n, np.int64)) == [(0, n, 1)]
    unit = np.random.default_rng(1).integers(0, 50, n // 5)
    assert (0, n, n // 5) in scan(np.tile(unit, 5))


def test_odd_rows(odd, none):
    got = {r.doc_id: r for r in collapse_runs(odd).collect() if r.doc_id != 5}
    assert got[1].text == "" and got[2].n_words == 0 and got[3].runs == []
    assert got[6].n_words == 30_000 and got[None].text == "row without an id"
    assert collapse_runs(odd).count() == 10 and collapse_runs(none).count() == 0
