import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wideml.llm import queries, warc
from wideml.llm.quality_model import score_quality
from wideml.llm.toxicity import INPUTS, WINDOW, Network, score_toxicity
from wideml.session import scratch_path


def test_archives_round_trip(spark):
    long = "<p>ü</p>\r\n\r\nWARC/1.1\r\n" * 60
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/\r\n3", "small"), (4, "http://a/4", "small"), (5, "http://a/5", None)]
    path = scratch_path(spark, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert len(got) == 5
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i].response.digest == hashlib.sha1(payload).hexdigest() and got[i].metadata.payload_bytes == len(payload)
        assert got[i].response.payload == (None if i == 1 else payload)
    assert (got[1].response.type, got[1].response.refers_to) == ("revisit", 2)
    assert {got[i].response.type for i in (2, 3, 4, 5)} == {"response"} and got[3].url == "http://a/3"


def test_damaged_payloads_show(spark, tmp_path, monkeypatch):
    long = "x" * 2000
    pages = spark.createDataFrame([(1, "http://a/1", long), (2, "http://a/2", long), (3, "http://a/3", "")], "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    read = warc.read_records

    def damaged(*args):
        """Records with a byte added to each response, which is made up for the test."""
        return read(*args).withColumn("block", F.expr("CASE WHEN type = 'response' THEN concat(block, X'21') ELSE block END"))

    monkeypatch.setattr(warc, "read_records", damaged)
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in queries.archived_captures(spark, str(tmp_path)).collect()}
    texts = {1: long, 2: long + "!", 3: "!"}  # the first page is a revisit
    assert got == {i: (len(t), hashlib.sha1(t.encode()).hexdigest()) for i, t in texts.items()}


def test_empty_archive(spark):
    path = scratch_path(spark, "warc")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.captures(warc.read_records(spark, path)).count() == 0


def test_network_gradients_match_differences():
    rng, network = np.random.default_rng(0), Network()
    x, y = rng.normal(size=(4, WINDOW, INPUTS)), np.array([0.0, 1, 1, 0])

    def loss():
        return np.logaddexp(0, np.where(y == 1, -1, 1) * network.logits(x)).mean()

    for name, gradient in network.gradients(x, y).items():
        values = network.p[name].reshape(-1)
        before, at = values[0], 1e-5
        values[0] = before + at
        high = loss()
        values[0] = before - at
        low = loss()
        values[0] = before
        assert gradient.reshape(-1)[0] == pytest.approx((high - low) / (2 * at), abs=1e-6)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: the word 'vile' marks toxic ones, signs at every word mark poor ones."""
    rng, rows = random.Random(4), []
    for i in range(600):
        words = [rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(60)]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(60)] = "vile"
        rows.append((i, " ".join(words if good else [w + "%%" for w in words]), good, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_accuracy(labelled, odd, none, score, label):
    docs, labels = labelled
    truth = {r.doc_id: r[label] for r in labels.collect()}
    rows = score(docs, labels).collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == truth[r.doc_id] for r in held_out) >= 0.95 * len(held_out)
    unlearned = score(odd, labels.where("false")).collect()
    assert len(unlearned) == 10 and all(0 <= r.score <= 1 for r in unlearned) and score(none, labels).count() == 0
