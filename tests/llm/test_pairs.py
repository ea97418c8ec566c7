"""Near copies, near vectors and nearest vectors against brute force."""

import random

import numpy as np
import pytest
from brute import groups, jaccard_groups

from txflow.llm.common import connected_components, local_components
from txflow.llm.jaccard import Similarity, drop_near_copies, jaccard_components
from txflow.llm.vector_dedup import near_vector_components, plan_passes
from txflow.llm.vector_search import hilbert_keys, nearest_vectors

DOCS = "doc_id long, text string, node long, n long"  # The last two clash with names used inside.


def made_up_texts():
    """Invented texts: edited copies at many distances, a shared passage, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioutnrs") for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    texts = []
    for size in (6, 12, 30, 80, 300):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 4, 8, 15):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(word() for _ in range(n)) for n in (1, 2, 2, 3, 5, 9, 20)]
    texts += ["Same  Words\there\nNow", "same words here now", "", None, " \n ", "one", "ONE", "one two", "é é é é é", "  x"]
    return texts + ["long " + " ".join(str(i) for i in range(30000))] * 2


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("k,num,den", [(4, 85, 100), (5, 80, 100), (2, 50, 100)])
def test_jaccard_groups_equal_brute_force(spark, k, num, den):
    texts = made_up_texts()
    ids = [3 * i % 101 for i in range(len(texts) - 2)] + [None, 7]  # One id missing, one repeated.
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in zip(ids, texts)], DOCS).repartition(5)
    found = jaccard_components(docs, Similarity(k, num, den))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert rows(found) == jaccard_groups(ids, texts, k, num, den)


def test_drop_near_copies_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(4, text, 1, 1), (2, text + " end", 1, 1), (9, "other words", 1, 1), (10, None, 1, 1), (11, "", 1, 1), (None, text, 1, 1)], DOCS)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 9, 10, 11]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_near_copies_are_rows_not_ids(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(50)) for c in "wv")
    rows = [(7, text), (2, text), (7, other), (2, text), (3, other + " end"), (5, ""), (5, ""), (8, None)]
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], "doc_id long, text string, _row int, row int")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [(2, text), (3, other + " end"), (5, ""), (5, ""), (8, "")]
    kept = drop_near_copies(docs.where("doc_id <> 3"))
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [(2, text), (5, ""), (5, ""), (7, other), (8, "")]


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(0, i) for i in range(1, 60)] + [(5, 5), (7, 0)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 0 for i in range(60)}
    a, b = np.array(edges).T
    assert local_components(a, b, 141)[[140, 59, 80]].tolist() == [100, 0, 80]


def made_up_vectors():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 16))
    near = np.concatenate([b + rng.standard_normal((n, 16)) * 0.14 for b, n in zip(base, [60, 30, 8, 8, 4, 4, 2, 2, 2, 1, 1, 1])])
    rows = [(i, [float(x) for x in v], int(i) % 3) for i, v in enumerate(near.astype(np.float32))]
    same = rows[0][1]
    rows += [(1000 + i, same, 0) for i in range(40)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] + same[1:], 0), (2003, [None] + same[1:], 0), (2004, same[:5], 0), (2005, same, None), (2006, [float("inf")] + same[1:], 0), (2007, [], 0)]
    return rows + odd


VECTORS = "vec_id long, embedding array<float>, label int"


def usable(v):
    return v is not None and len(v) == 16 and None not in v and bool(np.isfinite(v).all()) and any(v)


def test_near_vectors_equal_brute_force(spark):
    data = made_up_vectors()
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if usable(v) and label is not None else None for _, v, label in data]
    links = [(a, b) for a in range(len(data)) for b in range(a) if unit[a] is not None and unit[b] is not None and data[a][2] == data[b][2] and unit[a] @ unit[b] >= 0.98]
    root, count = groups(len(data), links), np.bincount(np.array(links).reshape(-1), minlength=len(data))
    low = {r: min(data[i][0] for i in range(len(data)) if root[i] == r) for r in set(root)}
    expected = sorted((data[i][0], int(count[i]), low[root[i]], low[root[i]] == data[i][0]) for i in range(len(data)))
    found = near_vector_components(spark.createDataFrame(data, VECTORS).repartition(4))
    assert sorted(tuple(r) for r in found.select("vec_id", "n_links", "component_id", "kept").collect()) == expected
    assert near_vector_components(spark.createDataFrame([], VECTORS)).count() == 0


def test_more_vectors_get_longer_words_and_more_passes():
    plans = [plan_passes(n, 0.98) for n in (0, 1000, 10**6, 10**10)]
    assert plans == sorted(plans) and plans[-1][0] < 63


def test_nearest_vectors_equal_brute_force(spark):
    data = made_up_vectors()
    used = [(i, np.array(v, float)) for i, v, _ in data if usable(v)]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(data, VECTORS).repartition(4), "vec_id % 10 = 0", 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    expected = {}
    for i, q in used:
        if i % 10 == 0:
            best = sorted((-float(np.einsum("i,i->", q, v)), j) for j, v in used if j != i)[:7]
            expected[i] = [(j, -s) for s, j in best]
    assert found.keys() == expected.keys()
    for i, best in expected.items():
        assert [j for j, _ in found[i]] == [j for j, _ in best]
        assert [s for _, s in found[i]] == pytest.approx([s for _, s in best], rel=1e-12)


def test_nearest_vectors_of_tiny_tables(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1)], VECTORS)
    assert [tuple(r) for r in nearest_vectors(two, "vec_id = 0", 20).collect()] == [(0, 1, 1, 0.5)]
    assert nearest_vectors(two.limit(0), "true", 20).count() == 0


def test_neighbours_on_a_hilbert_curve_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
