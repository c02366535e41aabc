"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model has a short vector for each term; the products of two terms'
vectors score the pair, so that an insult next to a group's name can weigh more than both alone.
Terms are words and their beginnings (inflected and compound forms share these), hashed into a fixed
number of bins.  A term enters the model if its frequency differs between the labels, alone or next to another
term: a group's name that clean texts use as well tells nothing until an insult stands beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm import words
from riskroll.session import cut_lineage, ship_package

BITS = 22
BEGINNINGS = (4, 5, 6)  # bytes
MAX_TRAINING_ROWS = 20_000
LEAST_ASSOCIATION = 20.0  # chi-square of one degree of freedom; by chance about 1 bin in 100,000
LEAST_ROWS = 3
FREQUENT = 0.02  # share of texts; such words are tried in pairs with each other and with telling words
LEAST_PAIR_ASSOCIATION = 40.0  # as above, for each word given the other; pairs are far more than words
FACTORS = 4


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: bins of known terms (sorted), their weights and vectors, and the intercept."""

    bins: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    intercept: float

    def scores(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probabilities of `n` texts; rows and terms: one entry for each known term in a text."""
        linear = np.bincount(rows, self.weights[terms], n)
        pairs = np.zeros(n)
        for f in range(self.vectors.shape[1]):
            v = self.vectors[terms, f]
            pairs += (np.bincount(rows, v, n) ** 2 - np.bincount(rows, v * v, n)) / 2
        return 1 / (1 + np.exp(-np.clip(self.intercept + linear + pairs, -30, 30)))


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bin of every term, repeats included."""
    starts, stops, bounds, total = words.cut_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    bins, rows = [words.hash_runs(total, starts, stops) >> np.uint64(64 - BITS)], [text]
    for n in BEGINNINGS:
        long = stops - starts >= n
        h = words.hash_runs(total, starts[long], starts[long] + n)
        bins.append(words.mix(h + np.uint64(n)) >> np.uint64(64 - BITS))
        rows.append(text[long])
    return np.concatenate(rows), np.concatenate(bins).astype(np.int64)


_WORD = 1 << BITS  # marks the bins of whole words


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of every text, each once; those that are whole words have a mark."""
    for batch in batches:
        for first, data, offsets in words.blocks(batch.column(2)):
            n = len(offsets) - 1
            starts, stops, bounds, total = words.cut_words(data, offsets)
            whole = np.unique(np.repeat(np.arange(n), np.diff(bounds)) << BITS | (words.hash_runs(total, starts, stops) >> np.uint64(64 - BITS)).astype(np.int64))
            rows, bins = _terms(data, offsets)
            both = np.unique(rows << BITS | bins)
            rows, bins = both >> BITS, both & (_WORD - 1) | np.isin(both, whole, assume_unique=True) * _WORD
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), batch.column(1).slice(first, n),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bins, pa.int32()))],
                names=["id", "label", "terms"])


def _association(hits: np.ndarray, seen: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Twice the log-likelihood ratio of `hits` toxic texts among `seen`, where `share` of all such texts are toxic."""
    def part(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(count > 0, count * np.log(np.maximum(count, 1) / np.maximum(expected, 1e-9)), 0)

    return 2 * (part(hits, seen * share) + part(seen - hits, seen * (1 - share)))


def telling_pairs(text: np.ndarray, word: np.ndarray, label: np.ndarray, frequent: np.ndarray, size: int, block: int = 1024) -> np.ndarray:
    """Which of `size` words tell together with another one, each of the two adding to what the other tells.

    text and word: one entry for each word in a text; `frequent`: the words of which one must be in a pair.
    Texts and partners are taken in blocks, so memory grows with the number of frequent words only.
    """
    found = np.zeros(size, bool)
    seen, hits = np.bincount(word, minlength=size).astype(float), np.bincount(word, label[text], size)
    share = hits / np.maximum(seen, 1)
    column = np.full(size, -1)
    column[frequent] = np.arange(len(frequent))
    order = np.argsort(text, kind="stable")
    text, word = text[order], word[order]
    cuts = np.searchsorted(text, np.arange(0, len(label) + block, block))
    for low in range(0, size, block):
        both = np.zeros((2, len(frequent), min(block, size - low)))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            left, right = np.zeros((block, both.shape[1]), np.float32), np.zeros((block, both.shape[2]), np.float32)
            t, w = text[a:b] - k * block, word[a:b]
            known, near = column[w] >= 0, (w >= low) & (w < low + block)
            left[t[known], column[w[known]]] = 1
            right[t[near], w[near] - low] = 1
            toxic = np.flatnonzero(label[k * block:(k + 1) * block])
            both[0] += left.T @ right
            both[1] += left[toxic].T @ right[toxic]
        partners = np.arange(low, low + both.shape[2])
        least = np.minimum(_association(both[1], both[0], share[frequent][:, None]), _association(both[1], both[0], share[partners][None, :]))
        pairs = (least >= LEAST_PAIR_ASSOCIATION) & (frequent[:, None] != partners[None, :]) & (both[0] >= LEAST_ROWS)
        found[frequent[pairs.any(axis=1)]] = True
        found[partners[pairs.any(axis=0)]] = True
    return found


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS, epochs: int = 300, seed: int = 5) -> FactorizationMachine:
    """Learn from the labelled texts.

    At most `max_rows` labelled rows are used, those with the smallest hashes of their ids, so that the
    training set has a fixed bound; the same rows are taken in every run.  Rows with a null id, label or
    text are left out; of several labels for one id, 1 counts.  Without any label of one class every text gets the
    share of label 1 as its score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.select(labels[id_col].cast("long").alias("id"), labels[label_col].cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text")).where("text is not null")
    rows = cut_lineage(texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
                       .mapInArrow(_labelled_terms, "id long, label int, terms array<int>"))
    n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (positive + 0.5) / (n + 1)
    a, seen = F.col("a"), F.col("seen")
    expected = seen * positive / max(n, 1)
    spread = expected * (1 - positive / max(n, 1)) * (1 - seen / max(n, 1)) + 1e-9
    telling = (seen >= LEAST_ROWS) & ((a - expected) ** 2 / spread >= LEAST_ASSOCIATION)
    term = F.col("marked").bitwiseAND(_WORD - 1).alias("term")
    tried = (rows.select("label", F.explode("terms").alias("marked")).groupBy(term)
             .agg(F.sum("label").cast("double").alias("a"), F.count("*").cast("double").alias("seen"), F.count_if(F.col("marked") >= _WORD).alias("whole"))
             .select("term", telling.alias("telling"), (F.col("whole") >= max(FREQUENT * n, LEAST_ROWS)).alias("frequent"))
             .where("telling or frequent").orderBy("term").toArrow())  # at most 2**BITS short rows
    listed = tried["term"].to_numpy()
    if not len(listed) or positive in (0, n):
        return FactorizationMachine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, FACTORS)), float(np.log(share / (1 - share))))
    shared = spark.sparkContext.broadcast(listed)

    def keep_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.zeros(_WORD, bool)
        listed[shared.value] = True
        for batch in batches:
            terms = batch.column(2)
            flat, row = terms.flatten().to_numpy(), np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
            kept = listed[flat & (_WORD - 1)]
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(terms)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[kept]))],
                                             names=["id", "label", "terms"])

    known = rows.mapInArrow(keep_listed, rows.schema).orderBy("id", "label", "terms").toArrow()  # at most max_rows
    label, marked = known["label"].to_numpy().astype(float), known["terms"].combine_chunks().flatten().to_numpy()
    text = np.repeat(np.arange(len(label)), known["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
    terms = np.searchsorted(listed, marked & (_WORD - 1))
    chosen_terms = tried["telling"].to_numpy(zero_copy_only=False)
    whole = marked >= _WORD
    chosen_terms = chosen_terms | telling_pairs(text[whole], terms[whole], label, np.flatnonzero(tried["frequent"].to_numpy(zero_copy_only=False)), len(listed))
    if not chosen_terms.any():
        return FactorizationMachine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, FACTORS)), float(np.log(share / (1 - share))))
    used = chosen_terms[terms]
    return _descend(listed[chosen_terms].astype(np.int64), text[used], (np.cumsum(chosen_terms) - 1)[terms[used]], label, epochs, seed)


def _descend(bins: np.ndarray, text: np.ndarray, terms: np.ndarray, label: np.ndarray, epochs: int, seed: int,
             decay: float = 1e-4, rate: float = 0.05) -> FactorizationMachine:
    """Minimize the mean log loss plus a penalty on squared weights by gradient steps with moment estimates."""
    n, size = len(label), len(bins)
    at = np.concatenate([np.zeros(1 + size), np.random.default_rng(seed).normal(0, 0.01, size * FACTORS)])
    at[0] = np.log((label.sum() + 0.5) / (n - label.sum() + 0.5))
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, epochs + 1):
        model = FactorizationMachine(bins, at[1:1 + size], at[1 + size:].reshape(size, FACTORS), at[0])
        error = (model.scores(text, terms, n) - label) / n
        slope = np.empty_like(at)
        slope[0], slope[1:1 + size] = error.sum(), np.bincount(terms, error[text], size)
        pairs = slope[1 + size:].reshape(size, FACTORS)
        for f in range(FACTORS):
            v = model.vectors[terms, f]
            pairs[:, f] = np.bincount(terms, error[text] * (np.bincount(text, v, n)[text] - v), size)
        slope[1:] += decay * at[1:]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        at = at - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(bins, at[1:1 + size], at[1 + size:].reshape(size, FACTORS), float(at[0]))


class _Scorer:
    """Scores text columns with a model that Spark has sent to the task."""

    def __init__(self, model: FactorizationMachine) -> None:
        self.model = model
        self.place = np.full(1 << BITS, -1, np.int32)
        self.place[model.bins] = np.arange(len(model.bins))

    def __call__(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, data, offsets in words.blocks(column):
            rows, bins = _terms(data, offsets)
            known = self.place[bins] >= 0
            both = np.unique(rows[known] << BITS | bins[known])
            out.append(self.model.scores(both >> BITS, self.place[both & ((1 << BITS) - 1)], len(offsets) - 1))
        return np.concatenate(out)


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return `id_col` and `score` (0 to 1, higher: more likely toxic) for every row of `docs`.

    Null texts, empty texts and texts without any known term get the score of the intercept.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scorer(batch.column(1)))], names=["id", "score"])

    return (docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
            .mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """Return the rows of `docs` whose score is below `limit`, all columns as they are, without a shuffle."""
    ship_package(docs.sparkSession)
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch.column(place)) < limit))

    return docs.mapInArrow(run, docs.schema)
