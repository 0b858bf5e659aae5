"""Hard negatives, vector codes and benchmark passages against plain computations on small made-up rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from modelyard.llm import decontamination, hard_negatives, vector_codes

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """(vec_id, label, embedding): ties, repeats, one vector on a third of the rows, and unusable rows."""
    random = np.random.default_rng(5)
    rows = [(i, int(random.integers(4)), [float(x) for x in random.normal(0, 0.4, 8).astype(np.float32)]) for i in range(900)]
    common = rows[1][2]
    rows = [(i, label, common if i % 3 == 1 else vector) for i, label, vector in rows]
    rows += [(900, None, common), (1000, 1, None), (1001, 1, [0.5, None] * 4), (1002, 2, [NAN] * 8), (1003, 2, [INF] * 8), (1100, 7, common),
             (1101, 3, [0.0] * 8), (1102, 3, [1.0, -1.0])]
    return rows


SCHEMA = "vec_id bigint, label int, embedding array<float>, tree string, code string, rank int"


def as_table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 0) for r in rows], SCHEMA).repartition(4)


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def whole(rows, scale):
    return np.array([np.floor(scale * np.array(v + [0.0] * (8 - len(v)))) for _, _, v in rows]).astype(int)


def test_hard_negatives_match_all_scores(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TREE", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    own = [r for r in vectors if usable(r[2]) and r[1] is not None]
    ids, labels, matrix = np.array([r[0] for r in own]), np.array([r[1] for r in own]), whole(own, 256)
    expected = []
    for a in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            hard = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            expected += [(ids[a], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(hard)]
    found = hard_negatives.mine_hard_negatives(as_table(spark, vectors), hard_negatives.F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(tuple(map(int, e)) for e in expected)


def test_tree_search_equals_sorting():
    random = np.random.default_rng(1)
    matrix = random.integers(-9, 9, (3000, 6)).astype(float)
    tree = hard_negatives.BoxTree(np.arange(3000), np.zeros(3000), matrix)
    assert len(tree.levels) > 2 and sorted(tree.ids) == list(range(3000))
    for anchor in matrix[:20]:
        scores = matrix @ anchor
        for least, most in ((-np.inf, np.inf), (-20, 15), (1e6, 2e6)):
            order = [i for i in np.lexsort((np.arange(3000), -scores)) if least <= scores[i] <= most][:7]
            found = hard_negatives.AnchorSearch(tree, anchor).best(np.ones(3000, bool), 7, least, most)
            assert found == [(scores[i], i) for i in order]


def test_vector_codes_match_all_distances(spark, vectors):
    own = sorted((r for r in vectors if usable(r[2])), key=lambda r: r[0])
    parts = np.stack(np.split(whole(own, 1024), 4, axis=1))
    books = parts[:, :64].copy()
    distances = lambda: np.stack([((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(parts, books)])
    for _ in range(4):
        nearest = distances().argmin(axis=2)
        for p in range(4):
            for e in set(nearest[p]):
                books[p, e] = parts[p][nearest[p] == e].sum(axis=0) // (nearest[p] == e).sum()
    codes, errors = distances().argmin(axis=2).T, distances().min(axis=2).sum(axis=0)
    expected = [(r[0], r[1], bytes(c.tolist()).hex(), e) for r, c, e in zip(own, codes, errors)]
    found, fitted = vector_codes.compress_vectors(as_table(spark, vectors), entries=64)
    assert (fitted == books).all()
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(str((i, l, c, int(e))) for i, l, c, e in expected)


def test_vector_operators_on_empty_tables(spark, vectors):
    for rows in ([], [r for r in vectors if not usable(r[2])]):
        table = as_table(spark, rows)
        assert hard_negatives.mine_hard_negatives(table, hard_negatives.F.lit(True)).count() == 0
        assert vector_codes.compress_vectors(table)[0].count() == 0


ITEM = "Alpha beta, gamma delta epsilon: zeta eta theta iota kappa lambda mu"
# Made-up items: null, wordless, short, repeated windows, a repeated id and one without id.
ITEMS = [(1, ITEM), (2, "Ünder the Øak"), (3, None), (4, " -- "), (5, "q"), (6, "one " * 12), (10, ITEM.upper()), (1, "second text of item one"),
         (None, "words without any id")]
PAGES = [(1, f"before {ITEM} after"), (2, "alpha BETA gamma-delta epsilon\nzeta eta theta iota kappa"), (3, None), (4, ""), (5, " ... "),
         (6, "the Øak ünder the øak Ünder the Øak"), (7, "a q, q b qq"), (8, "one " * 30), (9, ITEM.replace("eta", "x")), (10, ITEM[10:]),
         (11, f"{'filler word ' * 40000}{ITEM} {'more ' * 50000}{ITEM}"), (1, "another row with a used id"), (None, "Words without any id?")]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("most", [4_000_000, 60])
def test_benchmark_passages_match_every_position(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", most)
    windows = {}
    for name, text in ITEMS:
        own = words_of(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(name)
    expected = []
    for name, text in PAGES:
        own, hit, items = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if (window := tuple(own[at:at + size])) in windows:
                    hit |= set(range(at, at + size))
                    items |= windows[window]
        expected.append(str((name, len(own), sorted(hit), sorted(map(str, items - {None})))))
    docs = spark.createDataFrame([(*p, 0, "x") for p in PAGES], "doc_id bigint, text string, n_words int, items string").repartition(2)
    benchmark = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id bigint, text string, runs string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert sorted(str((r.doc_id, r.n_words, [w for run in r.runs for w in range(run["first"], run["last"] + 1)], r["items"])) for r in found) == sorted(expected)
    assert decontamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert all(r["items"] == [] for r in decontamination.find_benchmark_passages(docs, benchmark.limit(0)).collect())


def test_digest_of_found_items(spark, tmp_path):
    spark.createDataFrame(PAGES, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    row = decontamination.document_contamination(spark, str(tmp_path)).where("n_words = 14 AND doc_id = 1").first()
    assert (row.n_hit, row.n_items, row.contaminated) == (12, 2, True)
    assert row.items_sha256 == hashlib.sha256(b"1,10").hexdigest()
