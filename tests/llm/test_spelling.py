"""Spelling variants against a version that compares every pair of words."""

import random
from collections import Counter

from txflow.llm.spelling import document_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[p + 1 :] == b[p + 1 :] if len(a) == len(b) else a[p:] == b[p + 1 :]


def plain(words, least=2, ratio=10):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def test_variants_equal_plain_version(spark):
    rng = random.Random(9)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abeèÿn", k=rng.randint(7, 12)))
        for power in (300, 25, 2):  # A chain: each spelling is an edit away from one ten times as frequent.
            words += [word] * power
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", "aq"]) + word[at + 1 :]
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"] * 3 + ["once only here", "short", "", None]
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    want = plain(words)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert any(form and root != form for _, form, root, *_ in want)


def test_words_of_documents(spark):
    rows = [(1, "Straße ÀÉCHELLE-Grünewald foobar2bazquux 'CAPITALS'"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in document_words(docs).collect()] == [(1, "ÀÉchelle"), (1, "grünewald"), (1, "bazquux"), (1, "capitals")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
