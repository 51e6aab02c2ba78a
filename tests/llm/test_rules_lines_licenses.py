from wideml.llm.license_scan import scan_licenses
from wideml.llm.line_dedup import remove_boilerplate
from wideml.llm.quality_rules import ablation, apply_policy, measure


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_measurements(spark):
    eight = "a b c d e f g h"
    text = f"{eight} x {eight} i\n{eight}\n{eight}\n#*|"
    row = apply_policy(measure(docs(spark, [text]))).first()
    # Windows 'a..h' stand at 0, 9, 18 and 26; the two at the end and the rest share no other window.
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (35, 3, 1, 32)
    assert row.word_chars == 35 - 1 + 3 and row.base_failed and not row.kept


def test_ablation_counts_rules_that_fail_alone(spark):
    clean = " ".join(f"word{k}" for k in range(30))
    ledger = measure(docs(spark, [clean, "too short", clean + " #" * 10, "SHORT CAPITALS"]))
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in ablation(ledger).collect()}
    assert got["too_few_words"] == (2, 1) and got["capitals"] == (1, 0) and got["symbols"] == (1, 1)


def test_rules_on_odd_rows(odd, none):
    rows = apply_policy(measure(odd)).collect()
    assert len(rows) == 10 and {r.doc_id for r in rows if r.kept} == {6, 7}
    assert measure(none).count() == 0


def test_boilerplate_needs_many_sites_and_copies_stay_whole(spark):
    body = "{} tells a story of its own that is long enough to matter"
    rows = [(k, f"{body.format(k)}\n Menu \nEven", f"site{k}") for k in range(12)]
    rows += [(100 + k, "Even\nOwn text of one site, on many pages", "one") for k in range(12)]
    rows += [(200 + k, "The whole text is\ncopied everywhere", f"site{k}") for k in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_boilerplate(table).collect()}
    assert got[3] == (body.format(3), 2)
    assert got[105] == ("Own text of one site, on many pages", 1)
    assert got[207] == ("The whole text is\ncopied everywhere", 0)


def test_short_pages_lose_boilerplate_unless_they_are_copies(spark):
    menu = "Home, news, weather, sport and all the other sections"
    rows = [(k, f"{menu}\nOwn line {k}", f"site{k}") for k in range(12)]
    rows += [(100 + k, f"{menu}\nOn two sites", f"site{k}") for k in range(2)]
    rows += [(200 + k, f"{menu}\nOn two pages of a site", "site1") for k in range(2)]
    rows += [(300, f"{menu}\n\n", "site1")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_boilerplate(table).collect()}
    assert got == (
        {k: (f"Own line {k}", 1) for k in range(12)} | {100 + k: (f"{menu}\nOn two sites", 0) for k in range(2)}
        | {200 + k: ("On two pages of a site", 1) for k in range(2)} | {300: (f"{menu}\n\n", 0)})


def test_lines_of_odd_rows(odd, none):
    got = remove_boilerplate(odd)
    assert got.columns == [*odd.columns, "n_lines_removed"]
    assert sorted(map(str, (r.text for r in got.collect()))) == sorted(map(str, (r.text for r in odd.collect())))
    assert remove_boilerplate(none).count() == 0


def test_license_places_and_changed_notices(spark):
    texts = [
        "All rights reserved. Under the General Public-License; all rights reserved",
        "This work was licensed under the GNU General Public License, version 3",
        "all rights are reserved", "LICENSED under CC BY 4.0", None,
    ]
    got = {r.doc_id: r for r in scan_licenses(docs(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (3, 0, 8, "gpl,reserved")
    assert got[1].labels == "gpl,gpl-3.0" and 0 < got[1].score <= 1
    assert (got[2].n_base, got[2].first_word, got[2].labels) == (0, None, "")
    assert got[3].base_labels == "cc-by" and got[4].n_words == 0


def test_licenses_of_odd_rows(odd, none):
    assert scan_licenses(odd).count() == 10 and scan_licenses(none).count() == 0
