"""A text quality classifier: random-indexing word vectors and a small neural network.

Every word gets a sparse random vector, plus those of the words found beside it in
all texts; so does every word form (case, marks and ending).  A document is the
mean of its words' vectors and that of their forms.  A two-layer network, fitted on a bounded sample of labelled
texts, turns it into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.words import split_at_blanks
from modelyard.sources.tables import read_table

# Words have the numbers below ``WORDS``, word forms the next ``WORDS`` numbers.
WORDS, SIZE, NONZERO, HIDDEN, BLOCKS = 1 << 14, 48, 6, 24, 32
ROWS = 2 * WORDS
TRAINING_TEXTS = 6000
LETTERS = re.compile(r"[^\W\d_]+")


@lru_cache(1 << 17)
def word_numbers(word: str) -> tuple[int, int]:
    """The numbers of a word and of its form: case of its letters, other characters, and its last two letters."""
    case = lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"
    form = crc32(f"{LETTERS.sub(case, word)[:12]} {word.lower()[-2:]}".encode()) % (WORDS - 1) + 1
    return crc32(word.encode()) % WORDS, WORDS + form


def word_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and, in a second row, word forms of all texts, and where each text begins.

    The first form stands for a word equal to the one before.
    """
    words, order, begins = split_at_blanks(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "))
    numbers = np.array([word_numbers(w) for w in words], np.int64).reshape(-1, 2).T[:, order]
    echo = np.flatnonzero(order[1:] == order[:-1]) + 1
    numbers[1, np.setdiff1d(echo, begins)] = WORDS
    return numbers, begins


def index_vectors() -> np.ndarray:
    """The sparse random vector of every word and word form."""
    random = np.random.default_rng(0)
    index = np.zeros((ROWS, SIZE), np.int8)
    places = random.random((ROWS, SIZE)).argsort(axis=1)[:, :NONZERO]
    np.put_along_axis(index, places, random.choice(np.int8([-1, 1]), (ROWS, NONZERO)), axis=1)
    return index


def neighbour_sums(numbers: np.ndarray, begins: np.ndarray, index: np.ndarray) -> np.ndarray:
    """For every word and form, the sum of the index vectors of those beside it in the same text."""
    inside = np.setdiff1d(np.arange(1, numbers.shape[1]), begins)
    after, before = numbers[:, inside].ravel(), numbers[:, inside - 1].ravel()
    here, beside = np.concatenate([after, before]), np.concatenate([before, after])
    places = np.nonzero(index)[1].reshape(ROWS, NONZERO)
    signs = np.take_along_axis(index, places, axis=1)
    cells = (here[:, None] * SIZE + places[beside]).ravel()
    return np.bincount(cells, signs[beside].ravel(), ROWS * SIZE).astype(np.int64)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all words and forms from all whole texts (the only column).

    Every task adds up its texts; the sums meet in blocks, so only one matrix reaches the driver.
    """
    index = index_vectors()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * SIZE, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                total += neighbour_sums(*word_sequences(batch.column(0).slice(at, 500)), index)
        blocks = {k: block.tobytes() for k, block in enumerate(np.split(total, BLOCKS)) if block.any()}
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array(list(blocks.values()), pa.binary())], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         ["block", "sums"])

    schema = "block int, sums binary"
    found = texts.mapInArrow(count, schema).repartition(BLOCKS, "block").mapInArrow(add, schema).toArrow()
    beside = np.zeros((BLOCKS, ROWS * SIZE // BLOCKS), np.float32)
    for block, sums in zip(found["block"].to_pylist(), found["sums"].to_pylist()):
        beside[block] = np.frombuffer(sums, np.int64)
    beside = beside.reshape(ROWS, SIZE)
    return index + beside / np.maximum(np.linalg.norm(beside, axis=1, keepdims=True), 1)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vectors of each text's words and of their forms."""
    parts = []
    for at in range(0, len(texts), 100):
        numbers, begins = word_sequences(texts.slice(at, 100))
        sums = [np.add.reduceat(vectors[own], begins[:-1], axis=0) for own in numbers]
        parts.append(np.concatenate(sums, axis=1) / np.diff(begins)[:, None])
    return np.concatenate(parts) if parts else np.zeros((0, 2 * SIZE), np.float32)


def fit_network(inputs: np.ndarray, labels: np.ndarray, steps: int = 600) -> Callable[[np.ndarray], np.ndarray]:
    """Fit the network by gradient descent on 80% of the rows and its temperature on the rest."""
    random = np.random.default_rng(0)
    mean, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    weights = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]

    def layers(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(rows @ weights[0] + weights[1])
        return hidden, hidden @ weights[2] + weights[3]

    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    rows, fitting = (inputs - mean) / spread, random.random(len(labels)) < 0.8
    x, y = rows[fitting], labels[fitting]
    for step in range(1, steps + 1):
        hidden, logit = layers(x)
        error = (sigmoid(logit) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for w, slope, (m, v) in zip(weights, slopes, moments):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope ** 2 - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    logit, target = layers(rows[~fitting])[1], labels[~fitting]

    def loss(temperature: float) -> float:
        p = np.clip(sigmoid(logit / temperature), 1e-9, 1 - 1e-9)
        return -np.mean(target * np.log(p) + (1 - target) * np.log(1 - p))

    temperature = min(np.geomspace(0.5, 8, 30), key=loss) if len(target) else 1.0
    return lambda new: sigmoid(layers((new - mean) / spread)[1] / temperature)


def fit_quality_model(labelled: DataFrame, corpus: DataFrame | None = None) -> Callable[[pa.Array], np.ndarray]:
    """Fit on ``text`` and ``label`` (0 or 1) of at most ``TRAINING_TEXTS`` different texts; copies share their mean label.

    Word vectors come from the ``text`` of the whole corpus, or of all labelled rows without one.
    Training and scores read whole texts.  With labels of one kind only, every text
    gets that label's share as its score; without any, 0.5.
    """
    rows = labelled.where("text IS NOT NULL AND label IS NOT NULL").select(F.xxhash64("text").alias("name"), "text", "label")
    sample = rows.groupBy("name").agg(F.avg("label").alias("label")).orderBy("name").limit(TRAINING_TEXTS).toArrow()
    labels = np.asarray(sample["label"]).astype(float)
    if len(set(labels)) < 2:
        constant = float(labels.mean()) if len(labels) else 0.5
        return lambda texts: np.full(len(texts), constant)
    vectors = word_vectors((labelled if corpus is None else corpus).select("text"))
    names = np.asarray(sample["name"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_in(batch["name"], pa.array(names)))
            means = document_vectors(batch["text"], vectors).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(list(means), pa.list_(pa.float64()))], ["name", "means"])

    means = rows.select("name", "text").mapInArrow(read, "name bigint, means array<double>")
    means = means.groupBy("name").agg(F.first("means").alias("means")).orderBy("name").toArrow()
    network = fit_network(np.array(means["means"].to_pylist()), labels)
    return lambda new: network(document_vectors(new, vectors))


def score_quality(docs: DataFrame, model: Callable[[pa.Array], np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that the text is good; a null text is scored like an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model(texts), pa.float64())

    return docs.withColumn("score", score(F.col(text_col)))


def document_scores(spark: SparkSession, data_dir: str, limit: float = 0.7) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    # A bounded random choice of labels goes to the texts, so no text is shuffled; it leaves room for copies.
    chosen = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(3 * TRAINING_TEXTS)
    model = fit_quality_model(docs.join(F.broadcast(chosen), "doc_id"), docs)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= limit).cast("int").alias("predicted"))
