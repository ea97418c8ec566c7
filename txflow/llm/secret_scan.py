"""Finding secrets (keys, tokens, passwords) in whole texts.

All rules are compiled into one automaton that reads each byte once and tells where matches end. From there a second
automaton, the rule's mirror image, reads back to where they start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txflow.llm.automaton import Automaton, compile_rules, mirrored, parse, run
from txflow.llm.common import text_slices
from txflow.session import ship_by_value

SLICE = 1 << 20


class Rule(NamedTuple):
    """A secret is ``head`` followed by at least ``least`` characters of the class ``value``, and takes all that follow.

    Matches of one rule don't overlap; the leftmost counts. One with too short a value is dropped, together with what it covers.
    """

    kind: str
    head: str
    value: str
    least: int
    any_case: bool = False  # Letters of the head in either case.


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("payment", "[rs]k_live_", "[A-Za-z0-9]", 16),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", r"[A-Za-z0-9+/=\x0D\x0A]", 64),
]


def compile_secrets(rules: list[Rule]) -> tuple[Automaton, list[Automaton]]:
    """The automaton for where matches of any rule end, and per rule one that reads back from such an end.

    The second kind tells apart starts of any match (bit 0) and of one with a value long enough (bit 1).
    """
    forward, back = [], []
    for rule in rules:
        head, value = parse(rule.head, rule.any_case), parse(rule.value)
        forward.append(("cat", [head, ("rep", value, 1 if rule.head else rule.least, None)]))
        back.append(compile_rules([mirrored(("cat", [head, ("rep", value, n, None)])) for n in (1, rule.least)], anywhere=False))
    return compile_rules(forward), back


def _starts(automaton: Automaton, text: bytes, end: int, moves: list, classes: list) -> Iterator[tuple[int, bool]]:
    """Every start of a match that ends before ``end``, from right to left, and whether its value is long enough."""
    state = 0
    for at in range(end - 1, -1, -1):
        state = moves[state][classes[text[at]]]
        if state == automaton.dead:
            return
        if found := automaton.found[state]:
            yield at, bool(found & 2)


class SecretScanner:
    """Scans slices of texts with a set of rules."""

    def __init__(self, rules: list[Rule], forward: Automaton, back: list[Automaton]):
        self.rules, self.forward, self.back = rules, forward, back
        self.tables = [(b.moves.tolist(), b.byte_class.tolist()) for b in back]

    def spans(self, text: bytes, ends: dict[int, list[int]]) -> list[tuple[int, int, int]]:
        """``(start, rule, end)`` in bytes, given where matches of each rule end in the text."""
        found = []
        for rule, stops in ends.items():
            longest: dict[int, tuple[int, bool]] = {}
            for end in stops:
                starts = _starts(self.back[rule], text, end, *self.tables[rule])
                if not self.rules[rule].head:  # All starts lie in one run of value characters; only its first counts.
                    for last in starts:
                        pass
                    starts = [last]
                longest.update((start, (end, enough)) for start, enough in starts)
            free = 0
            for start in sorted(longest):
                end, enough = longest[start]
                if start >= free:
                    free = end
                    if enough:
                        found.append((start, rule, end))
        return sorted(found)

    def scan(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[str, int, int]]]]:
        """``(row, [(kind, start, end), ...])`` in characters, for each text with a secret."""
        # No rule has a zero byte, so no match runs from one text into the next.
        apart = pc.binary_join_element_wise(column.fill_null("").cast(pa.large_string()), *[pa.scalar(s, pa.large_string()) for s in ("", "\0")])
        for lo, _, data, offsets in text_slices(apart, SLICE):
            bits = run(self.forward, data)
            hits = np.flatnonzero(bits)
            last = bits[hits] & ~bits[np.minimum(hits + 1, len(bits) - 1)]
            hits, last = hits[last > 0], last[last > 0]
            rows = np.searchsorted(offsets, hits, side="right") - 1
            for row in np.unique(rows).tolist():
                base, mine = int(offsets[row]), rows == row
                ends: dict[int, list[int]] = {}
                for at, which in zip(hits[mine].tolist(), last[mine].tolist()):
                    for rule in range(len(self.rules)):
                        if which >> rule & 1:
                            ends.setdefault(rule, []).append(at + 1 - base)
                text = data[base : offsets[row + 1]]
                if found := self.spans(text.tobytes(), ends):
                    character = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
                    yield lo + row, [(self.rules[r].kind, int(character[s]), int(character[e])) for s, r, e in found]


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets`` for every row: an array of (kind, start, end) by start, then in the order of the rules.

    Places count characters from 0; ``end`` is the first character after the secret. NULL and empty texts have no secrets.
    Rows are taken one by one, so repeated rows and NULL ids stay as they are; other columns are left out.
    """
    ship_by_value()
    compiled = compile_secrets(rules)
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL("secrets array<struct<kind:string,start:bigint,end:bigint>>").fields])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules, *compiled)
        for batch in batches:
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for row, spans in scanner.scan(batch.column(1)):
                found[row] = [{"kind": k, "start": s, "end": e} for k, s, e in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, arrow.field("secrets").type)], schema=arrow)

    return rows.mapInArrow(scan, schema)
