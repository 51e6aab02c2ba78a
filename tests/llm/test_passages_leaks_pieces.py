import os
from wideml.llm.decontaminate import find_leaks
from wideml.llm.substring_dedup import WINDOW, remove_repeated_passages


def text(name, n):
    return [f"{name}{k}" for k in range(n)]


def test_passages_equal_those_of_all_windows(spark):
    shared = text("s", 70)
    words = {
        5: text("a", 33) + shared + text("b", 9), 2: shared[3:] + text("c", 41), 9: shared[:49], 8: text("d", 5) + shared[20:70],
        11: text("e", 7) + shared + shared,
    }
    seen, want = {}, {}
    for i in sorted(words):
        w = words[i]
        windows = [tuple(w[k : k + WINDOW]) for k in range(len(w) - WINDOW + 1)]
        gone = {j for k, x in enumerate(windows) if x in seen for j in range(k, k + WINDOW)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
        seen |= dict.fromkeys(windows, i)
    got = remove_repeated_passages(spark.createDataFrame([(i, "  ".join(w)) for i, w in words.items()], "doc_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == want


def test_passages_of_odd_rows(odd, none):
    got = {r.doc_id: r for r in remove_repeated_passages(odd).collect()}
    assert got[7].text == "end" and got[6].n_removed == 0 and got[1].text == got[2].text == got[3].text == ""
    assert remove_repeated_passages(odd).count() == 10 and remove_repeated_passages(none).count() == 0


def test_leaks_are_found_if_similar_enough(spark, odd, none):
    item, short = text("i", 60), "just three words"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None), (4, "")], "item_id long, text string")
    one, two = [*item], [*item]
    one[30] = two[20] = two[40] = "changed"
    rows = [
        (10, " ".join(text("a", 9) + item).upper()), (11, " ".join(one + text("b", 4))), (12, " ".join(two)),
        (13, f"x y {short} z"), (14, " ".join(item[:40])), (15, None),
    ]
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.start) for r in find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    # One changed word of 60 spoils 5 of 56 shingles, two spoil 10.
    assert got == {(10, 1): (1.0, 9), (11, 1): (round(51 / 61, 3), 0), (13, 2): (1.0, 2)}
    assert find_leaks(odd, benchmark).count() == 0 and find_leaks(none, benchmark).count() == 0
    assert find_leaks(odd, benchmark.where("false")).count() == 0
