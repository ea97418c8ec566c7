"""Token alignment against a version that walks over each text on its own."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from txflow.llm.alignment import align_tokenizers, byte_letters


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def ends(parts):
    total, out = 0, []
    for p in parts:
        total += len(p)
        out.append(total)
    return out


def plain_groups(texts, models):
    """Per text the groups of ids, as [(ids of A, ids of B), ...]."""
    a_model, b_model = Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    a_model.encode_special_tokens = True
    letters = byte_letters()
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_parts = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_parts = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_parts) != b"".join(b_parts):
            yield []
            continue
        a_ends, b_ends = ends(a_parts), ends(b_parts)
        cuts = [0, *sorted(set(a_ends) & set(b_ends))]
        yield [([i for i, e in zip(a, a_ends) if s < e <= t], [i for i, e in zip(b, b_ends) if s < e <= t]) for s, t in zip(cuts, cuts[1:])]


def test_alignment_equals_plain_version(spark, models):
    rng = random.Random(4)
    parts = ["a", "b", "the", " ", "  ", "\n", "\t", "ü", "é", "🙂", "漢", "==", "<|endoftext|>", "<s>", "<0x41>", "123", ".", "'s", "\0", "　", "\xa0", "word", "ing", "\r\n", "​", "ﬁ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(600)]
    texts += [None, "", "   ", "a ", "a▁b", "a" * 3000, " " * 700, "=a" * 900, "the cat " * 900, "x" + " " * 99 + "y"] + ["same text"] * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    found = {r.doc_id: r for r in align_tokenizers(docs, *models).collect()}
    groups = list(plain_groups(texts, models))
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    docs_with = Counter(p for c in links for p in c)
    highest = defaultdict(int)
    for (a, _), n in docs_with.items():
        highest[a] = max(highest[a], n)
    assert len(found) == len(texts)
    for i, (g, c) in enumerate(zip(groups, links)):
        r, spelled = found[i], ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), c.total()), texts[i]
        assert r.groups_sha256 == (hashlib.sha256(spelled.encode()).hexdigest() if g else "")
        assert r.count_sum == sum(n * docs_with[p] for p, n in c.items())
        assert r.n_best == sum(n for p, n in c.items() if docs_with[p] == highest[p[0]])


def test_no_rows(spark, models):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *models).count() == 0
