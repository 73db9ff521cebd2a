"""Fill-in-middle texts against slicing by characters, on texts made up for the test."""

import hashlib
import random

from hrlake.llm import middle

SCHEMA = "doc_id long, text string, form string, n string"


def test_index_converts_every_cut_both_ways():
    rng = random.Random(3)
    for _ in range(50):
        text = "".join(rng.choice("ab é€𐍈") for _ in range(rng.randint(0, 40)))
        index = middle.Characters.of(text.encode())
        assert index.count == len(text)
        for k in range(len(text) + 1):
            byte = len(text[:k].encode())
            assert (index.to_byte(k), index.to_character(byte)) == (byte, k)


def expected(key, text):
    one, two, plain, order = (int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if order % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_by_characters_and_come_back(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abc é€𐍈\n<>PSM") for _ in range(rng.randint(1, 90))) for _ in range(300)]
    texts += [None, "", "x", "has <M> in it", "<S", "é" * 70000, "same", "same"]
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)]
    rows += [rows[5], (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = middle.restore(middle.fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    wanted = {(k, *expected("" if k is None else k, t or "")) for k, t, *_ in rows}
    assert {(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found} == wanted
    text = {k: t or "" for k, t, *_ in rows}
    assert all(r["restored"] == text[r["doc_id"]] for r in found)
    assert all((r["restored_prefix_chars"], r["restored_middle_chars"]) == (r["prefix_chars"], r["middle_chars"]) for r in found)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    report = {r["doc_id"]: r for r in middle.middle_report(docs).collect()}
    for r in found:
        assert report[r["doc_id"]]["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
        assert report[r["doc_id"]]["restored_sha256"] == hashlib.sha256(text[r["doc_id"]].encode()).hexdigest()
    assert middle.middle_report(docs.limit(0)).count() == 0
