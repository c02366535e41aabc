"""Secrets in texts: known formats, and strings too random to be words or names.

Random strings are found by Shannon entropy.  A window slides over every long run of characters of one class
(letters and digits of a key's alphabet); counts are updated by the character that enters and the one that
leaves, so a run takes time in proportion to its length.  Windows above the class's limit are joined to spans.
Strings on the allow list, such as written-out alphabets and marked examples, are passed over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from riskroll.session import ship_package

#: Known formats: pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),  # no shorter run can hold a longer one
}
RANDOM = "random"
WINDOW = 20
#: Alphabets of keys and the least bits a character in a window; about 1 of 100 random windows has fewer.
CLASSES = {r"[A-Z0-9]": 3.4, r"[a-z0-9]": 3.4, r"[A-Za-z0-9+/]": 3.6}
#: Names with a year or a version change between letters and digits once or twice, random strings more often.
SWITCHES = 3
#: Strings that look random but are none: alphabets in order, marked examples and placeholders.
ALLOWED = (r"(?i)example|sample|dummy|placeholder|changeme", r"(?i)abcdefgh|qwertyui", r"01234567|12345678|98765432")

_ASCII = re.ASCII
_PATTERNS = {kind: (re.compile(p, _ASCII), group, least) for kind, (p, group, least) in KINDS.items()}
_RUNS = [(re.compile(f"{c}{{{WINDOW},}}", _ASCII), bits) for c, bits in CLASSES.items()]
_TERMS = [n * log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def random_parts(run: str, bits: float) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of `run` covered by windows of at least `bits` a character and `SWITCHES` changes
    between letters and digits."""
    counts = dict.fromkeys(run, 0)
    digit = [c.isdigit() for c in run]
    total, switches, start, end = 0.0, 0, None, 0  # total: sum of n * log2(n) over the counts n
    for i, c in enumerate(run):
        counts[c] += 1
        total += _TERMS[counts[c]] - _TERMS[counts[c] - 1]
        switches += i > 0 and digit[i] != digit[i - 1]
        first = i - WINDOW + 1
        if first > 0:
            old = run[first - 1]
            counts[old] -= 1
            total += _TERMS[counts[old]] - _TERMS[counts[old] + 1]
            switches -= digit[first - 1] != digit[first]
        if first >= 0 and switches >= SWITCHES and log2(WINDOW) - total / WINDOW >= bits:
            if start is not None and first > end:
                yield start, end
                start = None
            start, end = first if start is None else start, i + 1
    if start is not None:
        yield start, end


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in a text by start, then kind; random strings only where no known format is."""
    spans = [(*m.span(), kind) for kind, (pattern, group, least) in _PATTERNS.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = len(spans)
    found = sorted({(run.start() + a, run.start() + b) for pattern, bits in _RUNS for run in pattern.finditer(text)
                    if not allowed.search(run[0]) for a, b in random_parts(run[0], bits)})
    if found:
        taken, place, last = sorted(spans), 0, 0
        for start, end in found:
            while place < len(taken) and taken[place][1] <= start:
                place += 1
            if start >= last and (place == len(taken) or taken[place][0] >= end):
                spans.append((start, end, RANDOM))
                last = end
    order = [*KINDS, RANDOM]
    return sorted(spans, key=lambda s: (s[0], order.index(s[2]))) if known or found else spans


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed=ALLOWED) -> DataFrame:
    """Return `id_col` and `spans` (kind, start, end; characters, end exclusive) for every row of `docs`.

    Null and empty texts have no spans; repeated rows are scanned one by one; other columns don't matter.
    A random string that holds a match of one of the patterns `allowed` isn't reported; known formats always are.
    """
    ship_package(docs.sparkSession)
    skip = "|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allowed) or r"(?!)"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(skip, _ASCII)
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(text.as_py() or "", pattern)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], names=["id", "spans"])

    found = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(run, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
