"""Secrets against Python's own regexes. All credentials here are made up for the tests."""

import random
import re

import pyarrow as pa
import pytest

from txflow.llm.automaton import compile_rules, parse, run
from txflow.llm.common import text_slices
from txflow.llm.secret_scan import RULES, Rule, SecretScanner, compile_secrets, find_secrets


def plain(text, rules=RULES):
    """(kind, start, end) of every secret, one regex after the other."""
    found = []
    for order, r in enumerate(rules):
        head = f"(?i:{r.head})" if r.any_case else r.head
        for m in re.finditer(f"(?:{head})({r.value}+)", text, re.A):
            if len(m.group(m.re.groups)) >= r.least:
                found.append((m.start(), order, m.end()))
    return [(rules[o].kind, s, e) for s, o, e in sorted(found)]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(RULES, *compile_secrets(RULES))


def test_scanner_equals_regexes(scanner):
    rng = random.Random(11)
    parts = ["secret", "Token", "PASSWD", "api_key", "apikey", ":", "=", " ", '"', "'", "abc", "deadbeef", "AKIA", "A1B2C3D4", "ü", "0123", "\n", "==", "ſ", "_", "-"]
    parts += ["ghp_", "xoxb-", "AIza", "sk_live_", "-----BEGIN RSA PRIVATE KEY-----\n", "Zz9" * 12, "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += [None, "", "token=" + "a" * 300_000, "ab" * 200_000, "é" * 5000 + "secret: " + "x" * 12, "secret: token: abcdefghijklmnop"]
    found = dict(scanner.scan(pa.array(texts)))
    assert [found.get(i, []) for i in range(len(texts))] == [plain(t or "") for t in texts]
    assert len(found) > 500


@pytest.mark.parametrize("pattern", ["ab*c?", "(a|bc){2,3}", "[^a]b{2}", "a{2,}b|c", r"\x61\.b?", "(ab|a)(bc)?"])
def test_automaton_finds_every_end(pattern):
    rng = random.Random(pattern)
    texts = ["".join(rng.choices("abc.", k=700)) for _ in range(5)]
    automaton = compile_rules([parse(pattern)])
    for _, _, data, _ in text_slices(pa.array(texts), 1):
        text = data.tobytes().decode()
        ends = [any(re.fullmatch(pattern, text[s : e + 1]) for s in range(max(0, e - 40), e + 1)) for e in range(len(text))]
        assert (run(automaton, data) > 0).tolist()[:40] == ends[:40]
        short = [e for e in range(40, len(text)) if ends[e]]
        assert all(run(automaton, data)[short] > 0)


def test_rows_stay_as_they_are(spark):
    rows = [(1, "token=abcdefghijkl", "x"), (1, "token=abcdefghijkl", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = sorted(((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in find_secrets(docs).collect()))
    assert found == [(0, []), (1, [("assign", 0, 18)]), (1, [("assign", 0, 18)]), (2, [])]
    assert find_secrets(docs.limit(0), [Rule("pin", "pin=", "[0-9]", 4)]).count() == 0
