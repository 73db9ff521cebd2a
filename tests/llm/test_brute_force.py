"""Corpus operators against plain versions that try everything, and on repeated rows; all texts are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from hrlake.llm import licenses, pages, quality, sharding, tokens
from hrlake.llm.common import cut

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def field():
    return pages.train(list(pages.labelled_pages()))


def plain_spans(text):
    """Each kind's pattern tried from every place in turn; a match is passed over whole, whether valid or not."""
    shapes = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, shape in shapes.items():
        at = 0
        while at < len(text):
            match = re.compile(shape).match(text, at)
            if not match:
                at += 1
                continue
            digits = [int(c) for c in match[0] if c.isdigit()]
            check = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and check % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, at, match.end()))
            at = match.end()
    return found


def test_page_labels_equal_the_best_of_all_labellings():
    rng = random.Random(6)
    for _ in range(60):
        model = pages.Field({f"f{k}": rng.gauss(0, 1) for k in range(9)}, [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)])
        found = [rng.sample(sorted(model.weights), 3) for _ in range(rng.randint(0, 8))]
        scores = model.scores(found)
        total = lambda labels: sum(s for s, main in zip(scores, labels, strict=True) if main) + sum(model.moves[a][b] for a, b in itertools.pairwise(labels))
        assert model.label(found) == list(max(itertools.product([False, True], repeat=len(found)), key=total))


def plain_licenses(text, share=0.8):
    """Every template held against every block; phrases looked for at every word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    reach = max(len(t.text.split()) for t in licenses.TEMPLATES)
    places, phrases, labels, best = [], set(), set(), 0.0
    for t in licenses.TEMPLATES:
        own = t.text.split()
        if t.phrase:
            starts = [k for k in range(len(words)) if words[k : k + len(own)] == own]
            places += starts
            scores = [1.0] * bool(starts)
            phrases |= {t.label} if starts else set()
        else:
            blocks = [set(words[b : b + licenses.STRIDE + reach - 1]) for b in range(0, len(words), licenses.STRIDE)]
            scores = [s for b in blocks if (s := len(b & set(own)) / len(set(own))) >= share]
        labels |= {t.label} if scores else set()
        best = max([best, *scores])
    ends = (min(places), max(places)) if places else (None, None)
    return (len(words), len(places), *ends, ",".join(sorted(phrases)), ",".join(sorted(labels)), best)


def test_licenses_equal_comparing_every_block(spark):
    rng, texts = random.Random(8), []
    for _ in range(250):
        parts = []
        for _ in range(rng.randint(0, 4)):
            own = rng.choice(licenses.TEMPLATES).text.split()
            parts += [w for w in own if rng.random() > rng.choice([0, 0.1, 0.2, 0.3])]
            parts += [rng.choice(["word", "Über", "the", "License", "mit", "K", "42"]) for _ in range(rng.randint(0, 50))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", ", ", "-"]) for w in parts))
    found = {r[0]: tuple(r)[1:] for r in licenses.license_report(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert found == {k: plain_licenses(text) for k, text in enumerate(texts)}
    assert len({r[5] for r in found.values()}) > 10


def test_shards_fill_in_proportion_to_their_weights(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'' AS text")
    found = {r["shard"]: r["count"] / 10_000 for r in sharding.assign_shards(docs, [1.0, 2.0, 1.0]).groupBy("shard").count().collect()}
    assert found == {0: pytest.approx(1, abs=0.05), 1: pytest.approx(2, abs=0.05), 2: pytest.approx(1, abs=0.05)}


def test_rows_without_an_id_are_numbered_in_many_parts(spark, monkeypatch):
    parts = []
    monkeypatch.setattr(sharding, "cut", lambda df: parts.append(cut(df)) or parts[-1])
    docs = spark.range(6000).selectExpr("if(id % 3 = 0, null, id) AS doc_id", "if(id % 2 = 0, null, 'same') AS text")
    found = sharding.assign_shards(docs, [1.0] * 3).collect()
    slots = {k: sorted(r["slot"] for r in found if r["shard"] == k) for k in range(3)}
    assert sum(map(len, slots.values())) == 6000 and all(s == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in found if r["doc_id"] is None}) == 1
    assert parts[0].groupBy("shard", "part").count().agg({"count": "max"}).first()[0] < 10


def test_repeated_very_long_and_no_pages(spark, field):
    article = "<p>" + "A long sentence about one thing. " * 20_000 + "</p>"
    page = f"<body><nav><a href='/'>Home</a></nav><article><h1>Title of it</h1>{article}</article><footer>&copy; us</footer></body>"
    docs = spark.createDataFrame([(1, "u", page)] * 2 + [(2, "u", "<div class='x'>" * 20_000)], "page_id long, url string, html string")
    found = sorted(pages.extract_text(docs, field).collect())
    assert [r["n_chars"] for r in found] == [12 + 33 * 20_000 - 1] * 2 + [0] and found[0] == found[1]
    assert pages.extract_text(docs.limit(0), field).isEmpty()


def test_rules_read_tables_made_from_many_files(spark, tmp_path):
    text = "a plain line of words that nobody would want to leave out of a corpus"
    spark.range(60).selectExpr("id AS doc_id", f"'{text}' AS text").repartition(6).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for made in (docs, docs.distinct(), docs.join(docs.select("doc_id"), "doc_id"), docs.selectExpr("*", "1 AS _metadata")):
        assert quality.keep_good(made).count() == 60
