"""Near copies of vectors against comparing all pairs, on vectors made up for the test."""

import numpy as np

from hrlake.llm import vectors


def brute_force(rows, least=0.95):
    """Links, components and usable rows by comparing every pair."""
    usable = {k: np.array(v, float) for k, v in rows if v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = list(usable)
    links = {k: set() for k, _ in rows}
    for a in ids:
        for b in ids:
            x, y = usable[a], usable[b]
            if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[a].add(b)
    root = {}
    for start in sorted(links):
        open_ = [start]
        while open_:
            k = open_.pop()
            if k not in root:
                root[k] = start
                open_ += links[k]
    return {k: (len(links[k]), root[k], root[k] == k) for k in links}


def made_up_vectors(seed=1):
    """Single vectors, dense and loose groups, a chain, equal and scaled copies, and vectors that cannot be used."""
    rng = np.random.default_rng(seed)
    near = lambda x, spread: x + spread * np.linalg.norm(x) * rng.standard_normal(len(x)) / np.sqrt(len(x))
    found = list(rng.standard_normal((300, 64)))
    for spread, count in ((0.1, 90), (0.2, 60), (0.25, 40), (0.05, 25)):
        centre = rng.standard_normal(64)
        found += [near(centre, spread) for _ in range(count)]
    a, b = np.eye(64)[:2]
    found += [np.cos(t) * a + np.sin(t) * b for t in np.arange(0, 1.5, 0.11)]
    found += [found[0]] * 12 + [3 * found[1], found[2][:9], found[2][:9] * 2, np.zeros(64), np.full(64, np.nan), [], None, [1.0, None], [np.inf, 1.0], [2.0], [5.0]]
    order = rng.permutation(len(found))
    return [(int(k), None if v is None else [None if x is None else float(x) for x in v]) for k, v in zip(order, found, strict=True)]


def test_links_match_all_pairs(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], "vec_id long, embedding array<double>, code string, item int").repartition(4)
    wanted = brute_force(rows)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(df).collect()}
    assert got.keys() == wanted.keys()
    assert all(got[k][0] <= wanted[k][0] for k in got)
    assert sum(g[0] for g in got.values()) >= 0.98 * sum(w[0] for w in wanted.values())
    assert sum(got[k] == wanted[k] for k in got) >= 0.95 * len(got)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    schema = "vec_id long, embedding array<float>"
    one = [0.5] * 64
    rows = [(1, one), (1, one), (2, one), (None, one), (None, one), (3, None)]
    found = sorted((tuple(r) for r in vectors.near_vectors(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (None, 0, None, True)]
    assert vectors.near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_a_bucket_is_found_from_near_vectors():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((4000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    u = rng.standard_normal(a.shape)
    u -= (u * a).sum(axis=1)[:, None] * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * u / np.linalg.norm(u, axis=1)[:, None]
    met = np.zeros(len(a), bool)
    for table in range(vectors.TABLES):
        x, y = (vectors.buckets(v, table, vectors.HASHES, vectors.PROBES) for v in (a, b))
        met |= (x == y[:, :1]).any(axis=1) | (y == x[:, :1]).any(axis=1)
    assert met.mean() > 0.97
