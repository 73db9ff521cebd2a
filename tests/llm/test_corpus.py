"""Corpus operators against plain Python on rows made up for the tests, odd ones included."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hrlake.llm import components, dedup, licenses, mixing, pages, perplexity, quality, sharding, simhash, tokens
from hrlake.llm.queries import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, size string, hash string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Ordinary texts, copies, near copies, NULLs, blank and very long texts and a hot source; values are invented."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuéñ", k=rng.randint(2, 8)))
    line = lambda n: " ".join(word() for _ in range(n))
    texts = [line(rng.randint(12, 80)).capitalize() + ".\n" + line(9) for _ in range(60)]
    texts += [texts[0], texts[0].replace(" ", "  "), texts[1] + " ", None, "", " \t\n", "one", "Two words", "K İ mIT LICENSE"]
    texts += [line(20000), " ".join(["again and again it says the same"] * 9), "A\nB\nA\nA\n\n\n", "LOUD WORDS " * 9, "| # | $ | " * 9]
    texts += ["under the GNU General\nPublic License, or the Apache License; cc-by 4.0", "mail me@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111 at 10.0.0.1"]
    source = lambda k: None if k % 11 == 0 else "hot" if k % 3 == 0 else f"s{k % 5}"
    rows = [(k, t, "en" if k % 2 else None, source(k), None, "x", "y") for k, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    found = {r["doc_id"]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


def normal(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def test_exact_copies_match_grouping_by_text(docs, rows):
    groups = collections.defaultdict(list)
    for k, text, *_ in rows:
        groups[normal(text)].append(k)
    found = by_id(dedup.copy_report(docs))
    for k, text, *_ in rows:
        group = groups[normal(text)]
        expected = (min(group), len(group), k == min(group), hashlib.sha256(normal(text).encode()).hexdigest())
        assert tuple(found[k])[1:] == expected
    kept = dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(min, groups.values()))


def test_colliding_hashes_do_not_join_texts(docs):
    weak = dedup.find_copies(docs, digest=lambda text: F.length(text) % 3)
    assert sorted(weak.select("doc_id", "keep_id", "group_size").collect()) == sorted(dedup.find_copies(docs).select("doc_id", "keep_id", "group_size").collect())


def test_repeated_rows_leave_one(spark, docs):
    twice = docs.unionByName(docs)
    assert sorted(dedup.drop_copies(twice).select("doc_id").collect()) == sorted(dedup.drop_copies(docs).select("doc_id").collect())
    near = simhash.drop_near_copies(twice)
    assert near.count() == simhash.drop_near_copies(docs).count()
    nameless = spark.createDataFrame([(None, "a b", None, None, None, None, None)] * 2 + [(None, "c d", None, None, None, None, None)], SCHEMA)
    assert sorted(r["text"] for r in dedup.drop_copies(nameless).collect()) == ["a b", "c d"]


def plain_fingerprint(text, n=3):
    found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    shingles = [" ".join(found[k : k + n]) for k in range(max(len(found) - n + 1, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_match_all_pairs(docs, rows):
    prints = {k: plain_fingerprint(text) for k, text, *_ in rows if len(text or "") < 5000}
    found = by_id(simhash.near_copy_report(docs))
    assert all(found[k]["fingerprint"] == f"{p:016x}" for k, p in prints.items())
    bits = {k: int(r["fingerprint"], 16) for k, r in found.items()}
    root = {k: k for k in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: r["component_id"] for k, r in found.items()} == root


def test_links_find_every_near_fingerprint(spark):
    rng = random.Random(1)
    bits = {rng.getrandbits(64) for _ in range(20)}
    bits |= {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in list(bits) for _ in range(20)} | {0, 1, 2**64 - 1}
    signed = [b - 2**64 if b >> 63 else b for b in bits]
    links = simhash.near_links(spark.createDataFrame([(b,) for b in signed], "bits long"), 2).collect()
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert len(links) == len(expected) and {frozenset(r) for r in links} == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 140)}


def test_mix_comes_near_its_targets(docs, rows):
    found = by_id(mixing.mix_report(docs))
    source = {r[0]: r[3] for r in rows}
    largest, taken, target, size = (collections.Counter() for _ in range(4))
    for k, r in found.items():
        assert r["size"] == len(WORD.findall(rows[k][1] or "")) and r["taken"] in (0, r["size"], 2 * r["size"])
        s = source[k]
        largest[s], target[s] = max(largest[s], r["size"]), r["target"]
        taken[s] += r["taken"]
        size[s] += r["size"]
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 and target[s] <= 2 * size[s] for s in size)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    mixed = collections.Counter(r["doc_id"] for r in mixing.mix_documents(docs).collect())
    assert all(mixed[k] * r["size"] == r["taken"] for k, r in found.items())


def test_texts_without_an_id_of_their_own_are_mixed_one_by_one(spark):
    rows = [(None if k % 3 else 7, f"text {k} " + "word " * 8, f"s{k % 2}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sources = mixing.mix_report(docs, share=1.2).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.count("*").alias("n")).collect()
    assert [r["n"] for r in sources] == [150, 150] and all(abs(r["taken"] - r["target"]) <= 5 for r in sources)
    assert mixing.mix_documents(docs, share=1.2).count() * 10 == sum(r["taken"] for r in sources)


def test_targets_reshare_what_is_above_the_most(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources, (5, 2, 1), 1.5, 2).collect()}
    # 315 words: a stops at 20, b and c share 295 by 2 to 1, which is below 200 for both.
    assert found == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), "c": pytest.approx(295 / 3), None: 0.0}


def test_shards_number_rows_and_grow_into_the_new_one(docs, rows):
    found = by_id(sharding.assign_shards(docs, [1.0] * 4))
    more = by_id(sharding.assign_shards(docs, [1.0] * 5))
    slots = collections.defaultdict(list)
    for k, text, *_ in rows:
        r = found[k]
        data = (text or "").encode()
        assert (r["size"], r["text_crc32"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), more[k]["shard"])
        assert r["grown_shard"] in (r["shard"], 4)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_counts_match_plain_python(docs, rows):
    found = by_id(quality.quality_report(docs))
    for k, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = collections.Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if twice[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[k])[1:6] == counts
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert found[k]["base_failed"] == failed and not (failed and found[k]["kept"])
    assert all(found[k]["kept"] for k in range(60))
    assert sorted(r["doc_id"] for r in quality.keep_good(docs).collect()) == sorted(k for k, r in found.items() if r["kept"])


def test_scripts_without_case_may_hold_an_acronym(spark):
    # Sentences made up for the test.
    korean = "어제 NASA 연구원들은 새로운 망원경으로 먼 은하의 사진을 찍어 모두에게 보여 주었다"
    arabic = "نشرت وكالة NASA أمس صورا جديدة لمجرة بعيدة التقطها التلسكوب الكبير في الليل"
    loud = "EVERY WORD OF THIS TEXT IS WRITTEN IN CAPITALS SO IT Shouts"
    docs = spark.createDataFrame(list(enumerate([korean, arabic, loud])), "doc_id long, text string")
    assert {k: r["kept"] for k, r in by_id(quality.quality_report(docs)).items()} == {0: True, 1: True, 2: False}
    assert sorted(r["doc_id"] for r in quality.keep_good(docs).collect()) == [0, 1]


def test_license_phrases_across_lines_and_notices(docs, spark):
    found = by_id(licenses.license_report(docs))
    both = next(r for r in found.values() if r["n_base"] == 3)
    assert (both["first_word"], both["last_word"], both["base_labels"], both["score"]) == (2, 10, "apache,cc-by,gpl", 1.0)
    assert (found[68]["n_words"], found[68]["first_word"], found[68]["base_labels"]) == (4, 2, "mit")
    filler = "word " * 100
    notice = "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and its documentation files"
    texts = [(k, "word " * k + phrase) for k in range(25, 40) for phrase in ["mit license"]] + [(100, filler + notice + " " + filler), (101, "license mit cc x by")]
    found = by_id(licenses.license_report(spark.createDataFrame(texts, "doc_id long, text string")))
    assert all((found[k]["first_word"], found[k]["last_word"], found[k]["n_base"]) == (k, k, 1) for k in range(25, 40))
    assert (found[100]["labels"], found[100]["base_labels"]) == ("mit", "") and 0.8 <= found[100]["score"] < 1
    assert (found[101]["labels"], found[101]["score"], found[101]["first_word"]) == ("", 0.0, None)


def test_tokens_match_the_reference_encoder(docs, rows):
    path = vocabulary_path()
    ranks = {t: k for k, t in enumerate(tokens.read_ranks(path))}
    encoder = tiktoken.Encoding("test", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found, report = by_id(tokens.encode_documents(docs, path)), by_id(tokens.token_report(docs, path))
    for k, text, *_ in rows:
        ids = encoder.encode_ordinary(text or "")
        assert found[k]["ids"] == ids and found[k]["same"]
        assert tuple(report[k])[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_perplexity_tells_noise_from_text(spark, docs):
    trusted = docs.where("doc_id < 50").select("doc_id")
    found = by_id(perplexity.classify(docs, trusted, quantile=1.0))
    assert all(found[k]["kept"] for k in range(50)) and found[63]["perplexity"] is None and not found[63]["kept"]
    loud = [r for r in found.values() if r["doc_id"] in (72, 73)]
    assert all(not r["kept"] for r in loud)
    assert all(r["kept"] == (r["perplexity"] is not None) for r in by_id(perplexity.classify(docs, trusted.limit(0))).values())


def made_up_language(letters, n, seed):
    """Texts of invented words over the given letters."""
    rng = random.Random(seed)
    known = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(2000)]
    return [" ".join(rng.choices(known, k=60)) for _ in range(n)]


def test_texts_like_the_trusted_ones_are_kept(spark):
    rows = [(k, "en", t) for k, t in enumerate(made_up_language("abcdefghijklm", 160, seed=1))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = by_id(perplexity.classify(docs, docs.where("doc_id < 60").select("doc_id")))
    assert sum(found[k]["kept"] for k in range(60, 160)) >= 85


def test_languages_without_trusted_text_are_kept(spark):
    rows = [(k, "en", t) for k, t in enumerate(made_up_language("abcdefghijklm", 40, seed=1))]
    rows += [(100 + k, "el", t) for k, t in enumerate(made_up_language("αβγδεζηθικλμν", 20, seed=2))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = by_id(perplexity.classify(docs, docs.where("doc_id < 40").select("doc_id")))
    assert all(found[k]["kept"] and found[k]["threshold"] is None for k in range(100, 120))
    assert all(found[k]["threshold"] for k in range(40))


def plain_model(trusted):
    """Interpolated modified Kneser-Ney chance of a byte after others, straight from the definition."""
    counts = collections.Counter()
    for text in trusted:
        data = bytes(perplexity.ORDER - 1) + text.encode()
        counts.update(data[k : k + perplexity.ORDER] for k in range(len(text.encode())))
    orders = [counts]
    while len(orders) < perplexity.ORDER:
        orders.insert(0, collections.Counter(gram[1:] for gram in orders[0]))
    free = []
    for order in orders:
        n1, n2, n3, n4 = (max(sum(c == k for c in order.values()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        free.append([0] + [min(max(d, 0.01), k - 0.01) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))])

    def chance(gram):
        if not gram:
            return 1 / 256
        order, cost = orders[len(gram) - 1], free[len(gram) - 1]
        after = [c for g, c in order.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        return (order[gram] - cost[min(order[gram], 3)] + sum(cost[min(c, 3)] for c in after) * chance(gram[1:])) / sum(after)

    return chance


def test_perplexity_matches_the_definition_however_many_ngrams_are_joined(spark):
    trusted = ["the theme of these themes is that they are the same " * 3, "été, a thesis"]
    texts = [*trusted, "other themes, née", "the the the", "~", "", None, "the the the"]
    rows = [(k % 7, "en", t, k < 2) for k, t in enumerate(texts)]  # the last row repeats the first one's id
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, trusted boolean").repartition(3)
    chance, expected = plain_model(trusted), []
    for k, text in enumerate(texts):
        data = bytes(perplexity.ORDER - 1) + (text or "").encode()
        logs = [math.log(chance(data[i : i + perplexity.ORDER])) for i in range(len(data) - perplexity.ORDER + 1)]
        expected.append((k % 7, math.exp(-sum(logs) / len(logs)) if logs else -1))
    model = perplexity.train(docs)
    for slots in (1, 7, perplexity.SLOTS):
        found = sorted((r["doc_id"], r["perplexity"] or -1) for r in perplexity.score(docs, model, slots).collect())
        assert [k for k, _ in found] == [k for k, _ in sorted(expected)]
        assert [p for _, p in found] == pytest.approx([p for _, p in sorted(expected)])


def test_long_texts_are_read_in_blocks(monkeypatch):
    whole = next(perplexity.ngrams("long text, é " * 9))
    monkeypatch.setattr(perplexity, "BLOCK", 10)
    assert [n for part in perplexity.ngrams("long text, é " * 9) for n in part] == list(whole)


def test_main_text_of_held_out_and_broken_pages(spark):
    model = pages.train(list(pages.labelled_pages()))
    pairs = [(a, b) for page, gold in pages.labelled_pages(80, seed=21) for a, b in zip(model.label([pages.features(x) for x in pages.blocks(page)]), gold, strict=True)]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.95
    page = "<body><nav><a href=/>Home</a></nav><article><h1>A  title</h1><p>One &amp; two.<p>Three\n<b>bold</b> words.<script>var x='<p>no</p>'</script></article><footer>&copy; us</footer>"
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p unclosed"), (5, "u", "<script>x")]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert found == {1: "A title\nOne & two.\nThree bold words.", 2: "", 3: "", 4: "", 5: ""}


def test_text_after_an_icon_is_read():
    read = lambda page: [b.text for b in pages.blocks(page)]
    for icon in ('<svg class="icon" width="9"/>', "<svg/>", "<SVG />"):
        assert read(f"<p>Menu</p>{icon}<article><p>One.</p><svg><text>no</text></svg><p>Two.</p></article>") == ["Menu", "One.", "Two."]
        assert read(f"{icon}<p>One.</p>") == ["One."]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    at = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == docs.columns, name
        if name != "source mix":
            assert set(range(60)) <= {r["doc_id"] for r in at.select("doc_id").collect()}, name
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == at.count() and result.where("not same").isEmpty()
    assert os.path.isdir(str(tmp_path / "documents.parquet"))
