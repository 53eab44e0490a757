"""Score text quality with random-indexing word vectors and a small calibrated network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from incidentlab.llm.tokens import slices
from incidentlab.llm.words import BLANKS, hash_words, mix, text_buffer

#: Index vectors in the table, their length, and the entries of each that aren't zero.
SLOTS, SIZE, FILLED = 4096, 192, 12
#: Word vectors in the table, and how many words to each side count as near.
WORDS, NEAR = 1 << 15, 2
#: Words after which sums of 32 bits are passed on, before they can overflow.
MOST_ADDED = 1 << 28
#: Words paired with their neighbours at a time, rows of the table summed at a time, and words pooled at a time.
PAIRED, ROWS, POOLED = 1 << 20, 512, 1 << 12
HIDDEN, EPOCHS, BATCH, RATE = 32, 60, 256, 0.01

#: One bit for each kind of character: lower case, capitals, digits, sentence marks, stress, symbols, other letters.
_KINDS = np.full(256, 32, np.uint8)
for _bit, _chars in ((1, b"abcdefghijklmnopqrstuvwxyz"), (2, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (4, b"0123456789"), (8, b".,;:?'\"-()"), (16, b"!"),
                     (64, bytes(range(128, 256))), (0, BLANKS)):
    _KINDS[list(_chars)] = _bit


def index_vectors(seed: int = 7) -> np.ndarray:
    """Sparse random vectors of -1 and 1, nearly orthogonal to each other."""
    random = np.random.default_rng(seed)
    table = np.zeros((SLOTS, SIZE), np.float32)
    places = random.random((SLOTS, SIZE)).argsort(axis=1)[:, :FILLED]
    np.put_along_axis(table, places, random.choice(np.float32([-1, 1]), (SLOTS, FILLED)), axis=1)
    return table / np.sqrt(np.float32(FILLED))


def word_vectors(docs: DataFrame, table: np.ndarray) -> np.ndarray:
    """A vector of length 1 for each word of the corpus: the sum of the index vectors of the words seen near it.

    Words are hashed to `WORDS` rows, so the result has one size for any corpus; words that share a row share
    its vector. Rows that no word with a neighbour falls on are zeros. Sums are whole numbers until the end,
    so the order of the documents doesn't matter.
    """
    # Where each index vector is 1, and SIZE further on where it is -1: counts of these places give the sums.
    places = np.nonzero(np.hstack([table > 0, table < 0]))[1].reshape(SLOTS, FILLED)

    def packed(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, WORDS, 4096):
            seen = k + np.flatnonzero(sums[k : k + 4096].any(axis=1))
            yield pa.RecordBatch.from_pydict({"word": pa.array(seen.astype(np.int32)), "sums": pa.array([x.tobytes() for x in sums[seen]], pa.binary())})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, added = np.zeros((WORDS, SIZE), np.int32), 0
        for part in slices(batches):
            words = hash_words(part.column("text"), fold_case=True)
            row, slot, room = _row(words.hashes), _slot(words.hashes), words.room()
            for start in range(0, len(row), PAIRED):
                if added > MOST_ADDED:
                    yield from packed(sums)
                    sums, added = np.zeros_like(sums), 0
                added += PAIRED
                pairs = []
                for gap in range(1, NEAR + 1):
                    left = start + np.flatnonzero(room[start : start + PAIRED] > gap)
                    pairs += [row[left] * SLOTS + slot[left + gap], row[left + gap] * SLOTS + slot[left]]
                pairs = np.sort(np.concatenate(pairs))
                cuts = np.searchsorted(pairs, np.arange(0, WORDS + 1, ROWS) * SLOTS)
                for k, low, high in zip(range(0, WORDS, ROWS), cuts[:-1], cuts[1:]):
                    cells = (pairs[low:high] // SLOTS - k)[:, None] * (2 * SIZE) + places[pairs[low:high] % SLOTS]
                    counts = np.bincount(cells.ravel(), minlength=ROWS * 2 * SIZE).reshape(ROWS, 2, SIZE)
                    sums[k : k + ROWS] += (counts[:, 0] - counts[:, 1]).astype(np.int32)
        yield from packed(sums)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((WORDS, SIZE), np.int64)
        for batch in batches:
            for word, found in zip(batch.column("word").to_pylist(), _matrix(batch.column("sums"), np.int32)):
                sums[word] += found
        seen = np.flatnonzero(sums.any(axis=1))
        for k in range(0, len(seen), 4096):
            found = sums[seen[k : k + 4096]].astype(np.float64)
            found = (found / np.linalg.norm(found, axis=1, keepdims=True)).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"word": pa.array(seen[k : k + 4096].astype(np.int32)), "sums": pa.array([x.tobytes() for x in found], pa.binary())})

    # Two tables of sums for each core, however many files the corpus has.
    met = docs.select("text").coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(meet, "word int, sums binary")
    rows = met.repartition("word").mapInArrow(add_up, "word int, sums binary").toArrow()
    vectors = np.zeros((WORDS, SIZE), np.float32)
    if len(rows):
        vectors[rows.column("word").to_numpy()] = _matrix(rows.column("sums"), np.float32)
    return vectors


def _row(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(WORDS)).astype(np.int64)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def pooled_vectors(texts: pa.Array, vectors: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words, and beside it the mean vector of how they are written.

    The second half tells the kinds of characters of a word, together with those of the word before it, and
    whether it repeats that word; so words that the corpus has once count too. A text without words has zeros.
    """
    words = hash_words(texts, fold_case=True)
    counts = np.diff(words.first)
    out = np.zeros((len(counts), 2 * SIZE), np.float32)
    if not len(words.hashes):
        return out
    data, _ = text_buffer(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    row = _row(words.hashes)
    for k, (start, stop) in enumerate(zip(words.first[:-1], words.first[1:])):
        for at in range(start, stop, POOLED):
            out[k, :SIZE] += vectors[row[at : min(at + POOLED, stop)]].sum(axis=0)
    form = np.bitwise_or.reduceat(_KINDS[data], words.starts).astype(np.uint64)
    before, again = np.zeros_like(form), np.zeros_like(form)
    follows = owner[1:] == owner[:-1]
    before[1:] = np.where(follows, form[:-1], 255)
    again[1:] = follows & (words.hashes[1:] == words.hashes[:-1])
    for context in (form, form << np.uint64(8) | before | np.uint64(1 << 20), again | np.uint64(1 << 21)):
        slot = (mix(context + np.uint64(1)) % np.uint64(SLOTS)).astype(np.int64)
        found = np.bincount(slot, minlength=SLOTS) > 0
        seen, place = np.flatnonzero(found), (np.cumsum(found) - 1)[slot]
        held = np.bincount(owner * len(seen) + place, minlength=len(counts) * len(seen)).reshape(len(counts), len(seen))
        out[:, SIZE:] += held.astype(np.float32) @ table[seen]
    return out / np.maximum(counts, 1)[:, None].astype(np.float32)


@dataclass
class Network:
    """Two layers over standardised vectors; `temperature` makes the probabilities match held-back labels."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        one, bias, two, offset = self.layers
        return np.tanh((vectors - self.mean) / self.spread @ one + bias) @ two + offset

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(vectors) / self.temperature, -40, 40)))


def train(vectors: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows, then choose the temperature on the others."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    net = Network(vectors[used].mean(0), vectors[used].std(0) + 0.01, [
        random.normal(0, vectors.shape[1]**-0.5, (vectors.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)])
    first, second = [np.zeros_like(x) for x in net.layers], [np.zeros_like(x) for x in net.layers]
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // BATCH)):
            step += 1
            x = (vectors[rows] - net.mean) / net.spread
            one, bias, two, offset = net.layers
            hidden = np.tanh(x @ one + bias)
            error = (1 / (1 + np.exp(-np.clip(hidden @ two + offset, -40, 40))) - labels[rows]) / len(rows)
            back = np.outer(error, two) * (1 - hidden**2)
            slopes = [x.T @ back + 1e-4 * one, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                net.layers[k] = net.layers[k] - RATE * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = net.logits(vectors[held]), labels[held]
        tried = np.geomspace(0.25, 8, 60)
        net.temperature = float(min(tried, key=lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, max_rows: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """Probability that each whole text has quality 1, learnt from labels of documents where `learn_from` holds.

    The network is fitted on at most `max_rows` labelled documents, chosen by a hash of their ids; every
    document is scored. Word vectors come from all texts, labelled or not. Only texts go into a score. Null texts are scored as empty; labels that are null or
    contradict each other for an id are left out. Without labels of both kinds every score is their mean, or 0.5.
    """
    table = index_vectors()
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, table))
    known = (labels.where(learn_from & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
             .where("quality = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "quality"))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=1 << 20):
            pooled = pooled_vectors(part.column("text"), vectors.value, table)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "quality": part.column("quality"),
                                              "vector": pa.array([x.tobytes() for x in pooled], pa.binary())})

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(pool, "doc_id bigint, quality int, vector binary").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    truth = rows.column("quality").to_numpy().astype(np.float64)
    net = None
    if len(set(truth)) == 2:
        net = train(_matrix(rows.column("vector"), np.float32).astype(np.float64), truth)
    constant = float(truth.mean()) if len(truth) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=1 << 20):
            scores = net.scores(pooled_vectors(part.column("text"), vectors.value, table)) if net else np.full(len(part), constant)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(scores, pa.float64()),
                                              "predicted": pa.array((scores >= threshold).astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")
