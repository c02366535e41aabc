"""Benchmark decontamination: find benchmark passages in a corpus with Aho-Corasick automata over words.

An automaton of a whole benchmark takes hundreds of times the memory of its text.  So tasks hold the
benchmark as sorted hashes of its windows, and build automata of those windows only whose hashes occur in
the text at hand.  A large benchmark is held one part at a time; matches of all parts are put together
before words are counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskroll.llm.words import FOLD, blocks, cut_words, hash_runs, windows

WINDOW = 13
#: Bytes of benchmark text that a task holds at a time, with about 25 bytes more for each word.
PART_BYTES = 32 << 20
#: Windows in one automaton.
STRETCH = 20_000

_RESULT = ("id long, n_words long, n_hit long, items array<string>, "
           "spans array<struct<start: int, end: int, item: string>>")


class _Part(NamedTuple):
    """Windows of some benchmark items in the order of their hashes, and the folded text that holds them."""

    sizes: set[int]
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    items: list[str | None]
    text: bytes


class _Match(NamedTuple):
    """Words `first` to `last` of a text (end exclusive), at code points `start` to `end`, stand in `items`."""

    first: int
    last: int
    start: int
    end: int
    items: frozenset[str | None]


def _part(rows: list[tuple[str | None, str]], window: int) -> _Part:
    found, sizes, texts, at = [], set(), [], 0
    for first, data, offsets in blocks(pa.array([text for _, text in rows], pa.large_string())):
        starts, stops, bounds, total = cut_words(data, offsets)
        count = np.diff(bounds)
        held = set(np.minimum(count, window).tolist()) - {0}
        text = np.repeat(np.arange(len(count)), count)
        for n, words, hashes in windows(hash_runs(total, starts, stops), bounds, held):
            whole = (count[text[words]] == n) | (n == window)  # a shorter run is an item of its own
            words, hashes = words[whole], hashes[whole]
            found.append((hashes, starts[words] + at, (stops[words + n - 1] - starts[words]).astype(np.uint32),
                          (text[words] + first).astype(np.uint32)))
        sizes |= held
        texts.append(data.tobytes().translate(FOLD))
        at += len(data)
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.uint64)] * 4
    order = np.argsort(columns[0])
    return _Part(sizes, *(c[order] for c in columns), [item for item, _ in rows], b"".join(texts))


def _shared(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> list[Broadcast]:
    """Send the benchmark to the tasks, in parts of about PART_BYTES."""
    known = (benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[text_col].cast("string").alias("text"))
             .where("text is not null"))
    send, shared, rows, size = benchmark.sparkSession.sparkContext.broadcast, [], [], 0
    for row in known.toLocalIterator():
        rows.append((row.item, row.text))
        size += len(row.text.encode("utf-8", "replace"))
        if size >= PART_BYTES:
            shared.append(send(_part(rows, window)))
            rows, size = [], 0
    return [*shared, send(_part(rows, window))] if rows or not shared else shared


def _held(shared: list[Broadcast]) -> Iterator[_Part]:
    """The parts in turn.  If there are several, each is let go before the next is read from disk."""
    for part in shared:
        yield part.value
        if len(shared) > 1 and part._path:
            vars(part).pop("_value", None)


def _automaton(part: _Part, hashes: np.ndarray, number: dict[bytes, int]) -> ahocorasick.Automaton:
    """The windows with these hashes as runs of word numbers, each with its length and the items that hold it."""
    found: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
    for low, high in zip(np.searchsorted(part.hashes, hashes), np.searchsorted(part.hashes, hashes, "right"), strict=True):
        for i in range(low, high):
            start = int(part.starts[i])
            key = tuple(number.get(w, 0) for w in part.text[start:start + int(part.lengths[i])].split())
            if all(key):
                found[key].add(part.items[part.holders[i]])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for key, items in found.items():
        automaton.add_word(key, (len(key), frozenset(items)))
    if found:
        automaton.make_automaton()
    return automaton


def _matches(part: _Part, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, _Match]]]:
    """Number of words of each text, and the matches with the text that has them."""
    starts, stops, bounds, total = cut_words(data, offsets)
    seen = []
    for n, at, hashes in windows(hash_runs(total, starts, stops), bounds, part.sizes):
        near = np.minimum(np.searchsorted(part.hashes, hashes), len(part.hashes) - 1)
        known = part.hashes[near] == hashes
        seen.append((at[known], at[known] + n, hashes[known]))

    def found() -> Iterator[tuple[int, _Match]]:
        if not any(len(s[0]) for s in seen):
            return
        first, last, hashes = (np.concatenate(c) for c in zip(*seen, strict=True))
        order = np.argsort(first, kind="stable")
        first, last, hashes = first[order], last[order], hashes[order]
        text = np.searchsorted(bounds, first, "right") - 1
        for t in np.unique(text):
            raw = data[offsets[t]:offsets[t + 1]]
            points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # bytes to code points
            low, high = np.searchsorted(text, [t, t + 1])
            for i in range(low, high, STRETCH):
                here = slice(i, min(i + STRETCH, high))
                a, b = int(first[i]), int(last[here].max())
                folded = data[starts[a]:stops[b - 1]].tobytes().translate(FOLD).split()
                number = {w: k for k, w in enumerate(dict.fromkeys(folded), 1)}
                automaton = _automaton(part, np.unique(hashes[here]), number)
                for end, (n, items) in automaton.iter(tuple(number[w] for w in folded)) if len(automaton) else ():
                    x, y = a + end + 1 - n, a + end + 1
                    yield int(t), _Match(x - int(bounds[t]), y - int(bounds[t]), int(points[starts[x] - offsets[t]]),
                                         int(points[stops[y - 1] - offsets[t]]), items)

    return np.diff(bounds), found()


def _summary(matches: list[_Match]) -> tuple[int, list[str], list[dict]]:
    """Words inside any match, the items found, and the merged matches of each."""
    hit = reached = 0
    spans: dict[str, list[list[int]]] = defaultdict(list)
    for m in sorted(matches, key=lambda m: m[:2]):
        hit += max(0, m.last - max(m.first, reached))
        reached = max(reached, m.last)
        for item in m.items - {None}:
            merged = spans[item]
            if merged and m.first <= merged[-1][0]:
                merged[-1][0], merged[-1][2] = max(merged[-1][0], m.last), max(merged[-1][2], m.end)
            else:
                merged.append([m.last, m.start, m.end])
    return hit, sorted(spans), [{"start": a, "end": b, "item": item} for item in sorted(spans) for _, a, b in spans[item]]


def _scan(column: pa.Array, shared: list[Broadcast]) -> tuple[np.ndarray, dict[int, tuple[int, list[str], list[dict]]]]:
    """Number of words of each text, and a summary of those that have matches in any part."""
    n_words, matches = np.zeros(len(column), np.int64), defaultdict(list)
    for part in _held(shared):
        for first, data, offsets in blocks(column):
            count, found = _matches(part, data, offsets)
            n_words[first:first + len(count)] = count
            for text, match in found:
                matches[first + text].append(match)
    return n_words, {text: _summary(found) for text, found in matches.items()}


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Find every run of `window` words of a benchmark item in every text.

    An item of fewer words, but not none, is one shorter run.  Words are compared in ASCII lower case,
    whatever stands between them.  Returns per row of `docs`: `id_col`, `n_words`, `n_hit` (words inside
    any match), `items` (ids of the items found, as sorted strings) and `spans` (merged matches per item,
    as code points of the original text).  Null texts have no words; items without a text match
    nothing, and those without an id count as hits but aren't listed; repeated rows are each scanned.
    """
    shared = _shared(benchmark, item_col, item_text_col, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = _scan(batch.column(1), shared)
            hit, items, spans = zip(*(found.get(i, (0, [], [])) for i in range(len(batch))), strict=True) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words), pa.array(hit, pa.int64()), pa.array(items, pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item", pa.string())])))],
                names=["id", "n_words", "n_hit", "items", "spans"])

    narrow = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return narrow.mapInArrow(scan, _RESULT).withColumnRenamed("id", id_col)


def contaminated(n_hit, n_words):
    """A text is contaminated if at least a twentieth of its words lie inside benchmark matches."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Return the rows of `docs` that aren't contaminated, all columns as they are, without a shuffle."""
    shared, place = _shared(benchmark, item_col, item_text_col, window), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = _scan(batch.column(place), shared)
            yield batch.filter(pa.array([not contaminated(found[i][0] if i in found else 0, int(n)) for i, n in enumerate(n_words)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
