import random

from wideml.llm.joins import components
from wideml.llm.near_dedup import near_duplicates


def brute(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else ({tuple(w)} if w else set())
    root = dict.fromkeys(sets)
    for i in sorted(sets):
        if root[i] is None:
            root[i], edge = i, [i]
            while edge:
                a = sets[edge.pop()]
                for j, b in sets.items():
                    if root[j] is None and a and b and 100 * len(a & b) >= percent * len(a | b):
                        root[j] = i
                        edge.append(j)
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    texts = {}
    for i in range(160):  # copies of a few texts with ever more words changed
        words = [f"w{i % 5}_{k}" for k in range(80)]
        for _ in range(rng.randrange(6)):
            words[rng.randrange(80)] = f"new{rng.random()}"
        texts[i] = " ".join(words)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(odd, none):
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(odd).collect()), key=str)
    assert [g for g in got if g[0] in (1, 2, 3)] == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    assert [g for g in got if g[0] in (4, 5)] == [(4, 1, 4), (5, 1, 4), (5, 1, 4)]
    assert {g[2] for g in got if g[0] in (6, 7)} == {6}
    assert len(got) == 10 and near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}
