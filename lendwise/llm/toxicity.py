"""Score texts for toxicity with a subsequence string kernel.

Two words are alike when they share many character triples in the same order,
even with other characters in between; each skipped character halves a triple's
weight.  So ``id-iot`` and ``idiiot`` stay close to ``idiot``, and so do
inflections that share a stem.  Single characters in a row ("i d i o t") are read
as one word.

A support vector machine is trained on words of labelled texts in the space that
a set of landmark words spans (Nystroem approximation).  As the kernel is a dot
product over triples, the trained machine folds into one weight per triple, and
scoring a text takes table look-ups only.  The most toxic words of a text decide
its probability.

A first machine is trained on some of the words.  All words then correct it: each pass
over them sums the gradient in parallel, and the first machine's curvature turns it into a step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.words import SPACED, Words, owners, slices, split_words, take_words

#: Labelled texts that the machine learns from, at most; chosen by a hash of the key.
TRAINING_TEXTS = 20_000
#: Words that the first machine is trained on: those most tied to toxic texts, and any others.
SUSPECT_WORDS, OTHER_WORDS = 2_000, 8_000
LANDMARKS = 300
#: Passes over all words that correct the first machine.
PASSES = 6
#: Characters that a triple may span, and the factor for each one skipped.
SPAN, DECAY = 8, 0.5
RIDGE = 0.02

#: Symbols: letters, the end bytes of characters beyond ASCII, and the edges of a word; others only widen gaps.
_SYMBOLS, _EDGE, _OTHER = 64, 59, 63
_SYMBOL = np.full(256, _OTHER, np.int64)
_SYMBOL[0x61:0x7B] = np.arange(26)
_SYMBOL[0x80:0xC0] = 26 + (np.arange(64) & 31)


class Machine(NamedTuple):
    """A machine in the space that the landmarks span, and what it takes to improve it."""

    marks: tuple[np.ndarray, np.ndarray, np.ndarray]  #: landmark, triple and weight of each triple in a landmark
    whiten: np.ndarray  #: from products with the landmarks to coordinates
    curvature: np.ndarray
    solution: np.ndarray  #: weight of each coordinate, and the constant

    def triples(self, solution: np.ndarray) -> np.ndarray:
        """A solution as one weight per triple."""
        mark, triple, weight = self.marks
        return np.bincount(triple, weight * (self.whiten @ solution[:-1])[mark], _SYMBOLS**3)


class Model(NamedTuple):
    triples: np.ndarray  #: weight of each triple of symbols
    bias: float
    slope: float  #: from a text's most toxic words to log odds
    offset: float


def joined(words: Words) -> Words:
    """Read single characters in a row as one word."""
    single = np.diff(words.offsets) == 1
    glue = np.zeros(len(single), bool)
    glue[1:] = single[1:] & single[:-1]
    glue[words.bounds[:-1][words.bounds[:-1] < len(glue)]] = False
    keep = np.append(~glue, True)
    before = np.concatenate([[0], np.cumsum(keep[:-1])])
    return Words(words.letters, words.offsets[keep], before[words.bounds])


def _symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words as symbols between edges, where each begins, and the distance to its end."""
    sizes = np.diff(words.offsets) + 2
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(starts[-1], _EDGE)
    inner = np.ones(len(out), bool)
    inner[starts[:-1]] = inner[starts[1:] - 1] = False
    out[inner] = _SYMBOL[words.letters]
    return out, starts[:-1], np.repeat(starts[1:], sizes) - np.arange(len(out))


def _triples(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Triples of all words, by gap pattern: where they begin, their number, their weight."""
    symbols, _, left = _symbols(words)
    for third in range(2, SPAN):
        first = np.flatnonzero((left > third) & (symbols != _OTHER))
        first = first[symbols[first + third] != _OTHER]
        outer = symbols[first] * _SYMBOLS * _SYMBOLS + symbols[first + third]
        for second in range(1, third):
            middle = symbols[first + second]
            some = middle != _OTHER
            yield first[some], (outer + middle * _SYMBOLS)[some], DECAY ** (third - 2)


def word_values(words: Words, triples: np.ndarray) -> np.ndarray:
    """Each word's product with the weights ``triples``, relative to its length in triples."""
    symbols, starts, _ = _symbols(words)
    total, norm = np.zeros(len(symbols)), np.zeros(len(symbols))
    for first, triple, weight in _triples(words):
        total[first] += weight * triples[triple]
        norm[first] += weight * weight
    return np.add.reduceat(total, starts) / np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1e-9))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The triples of all words, with each one's word and its weight relative to the word's length."""
    _, starts, _ = _symbols(words)
    first, triple, weight = (np.concatenate(x) for x in zip(
        *((f, t, np.full(len(f), w)) for f, t, w in _triples(words)), strict=True))
    word = np.searchsorted(starts, first, side="right") - 1
    return word, triple, weight / np.sqrt(np.maximum(np.bincount(word, weight * weight, len(starts)), 1e-9))[word]


def _ridge(size: int) -> np.ndarray:
    return np.append(np.full(size - 1, RIDGE), 1e-6)


def _support_vectors(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A linear machine with squared hinge loss, by Newton steps, and its curvature; the last column is the constant.

    Each row counts ``toxic`` times as an example of its class and ``clean`` times as one of the other.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    solution, wrong = np.zeros(x.shape[1]), np.ones((2, len(x)), bool)
    for _ in range(20):
        pull, push = toxic * wrong[0], clean * wrong[1]
        curvature = (x * (pull + push)[:, None]).T @ x + np.diag(_ridge(x.shape[1]))
        solution = np.linalg.solve(curvature, x.T @ (pull - push))
        side = x @ solution
        now = np.stack([side < 1, -side < 1])
        if (now == wrong).all():
            break
        wrong = now
    return solution, curvature


def _train_words(found: pd.DataFrame) -> Machine:
    """The first machine, from words with their toxic and clean texts."""
    words = split_words(pa.array(found["word"]))
    suspect = np.argsort(-found["lift"].to_numpy(), kind="stable")[: LANDMARKS // 2]
    other = np.random.default_rng(1).permutation(len(found))[: LANDMARKS // 2]
    marks = np.unique(np.concatenate([suspect, other]))
    mark, triple, weight = _features(split_words(pa.array(found["word"].iloc[marks])))
    used, place = np.unique(triple, return_inverse=True)
    compact = np.zeros((len(marks), len(used)))
    np.add.at(compact, (mark, place), weight)
    in_marks = mark, triple, weight
    word, triple, weight = _features(words)
    place = np.minimum(np.searchsorted(used, triple), len(used) - 1)
    some = used[place] == triple
    word, place, weight = word[some], place[some], weight[some]
    kernel = np.stack([np.bincount(word, weight * own[place], len(found)) for own in compact], 1)
    values, vectors = np.linalg.eigh(kernel[marks])
    some = values > 1e-6 * values[-1]
    whiten = vectors[:, some] / np.sqrt(values[some])
    mapped, share = kernel @ whiten, found["share"].to_numpy()
    solution, curvature = _support_vectors(mapped, found["toxic"].to_numpy() * share, found["clean"].to_numpy() * share)
    return Machine(in_marks, whiten, curvature, solution)


def _slope(words: Words, toxic: np.ndarray, clean: np.ndarray, triples: np.ndarray, bias: float) -> tuple[float, float, np.ndarray]:
    """The words' loss, and how fast it falls with the constant and with each triple's weight."""
    side = word_values(words, triples) + bias
    short, over = np.maximum(1 - side, 0), np.maximum(1 + side, 0)
    pull = toxic * short - clean * over
    symbols, starts, _ = _symbols(words)
    owner = owners(np.append(starts, len(symbols)))
    norm = np.zeros(len(starts))
    for first, _, weight in _triples(words):
        norm += np.bincount(owner[first], minlength=len(starts)) * weight * weight
    each, fall = pull / np.sqrt(np.maximum(norm, 1e-9)), np.zeros(_SYMBOLS**3)
    for first, triple, weight in _triples(words):
        fall += np.bincount(triple, weight * each[owner[first]], len(fall))
    return float(toxic @ short**2 + clean @ over**2) / 2, float(pull.sum()), fall


def _correct(machine: Machine, counts: DataFrame) -> np.ndarray:
    """The machine's solution after PASSES over all words; a step that makes the loss worse is shortened."""
    ridge, size = _ridge(len(machine.solution)), machine.whiten.shape[0]
    best, solution, step, at = np.inf, machine.solution, np.zeros(len(machine.solution)), machine.solution
    (mark, triple, weight), context = machine.marks, counts.sparkSession.sparkContext
    for _ in range(PASSES):
        shared = context.broadcast((machine.triples(at), float(at[-1])))

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + 2)
            for batch in slices(batches, "word"):
                words = split_words(batch.column("word"))
                loss, constant, fall = _slope(words, batch.column("toxic").to_numpy(), batch.column("clean").to_numpy(), *shared.value)
                total += np.concatenate([[loss, constant], np.bincount(mark, weight * fall[triple], size)])
            yield pa.record_batch({"place": pa.array(np.arange(len(total))), "value": pa.array(total)})

        sums = (counts.select("word", "toxic", "clean").mapInArrow(add, "place long, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy())
        shared.unpersist()
        loss = sums[0] + ridge @ at**2 / 2
        if loss < best:
            fall = np.append(machine.whiten.T @ sums[2:], sums[1]) - ridge * at
            best, solution, step = loss, at, np.linalg.solve(machine.curvature, fall)
        else:
            step = step / 4
        at = solution + step
    return solution


def text_values(texts: pa.Array, triples: np.ndarray, bias: float) -> np.ndarray:
    """How toxic each text's worst word is; without words, as an average one."""
    words = joined(split_words(texts, SPACED, lower=True))
    out = np.full(len(texts), bias)
    if len(words.offsets) > 1:
        _, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        values = (word_values(take_words(words, first), triples) + bias)[place]
        full = np.flatnonzero(np.diff(words.bounds))
        out[full] = np.maximum.reduceat(values, words.bounds[full])
    return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word stands."""
    for batch in slices(batches):
        words = joined(split_words(batch.column("text"), SPACED, lower=True))
        if len(words.offsets) < 2:
            continue
        _, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        once = np.unique(word * batch.num_rows + owners(words.bounds))
        label = batch.column("toxic").to_numpy(zero_copy_only=False)[once % batch.num_rows]
        toxic = np.bincount(once // batch.num_rows, label, len(first)).astype(np.int64)
        clean = np.bincount(once // batch.num_rows, 1 - label, len(first)).astype(np.int64)
        yield pa.record_batch({"word": take_words(words, first).strings().cast(pa.string()),
                               "toxic": pa.array(toxic), "clean": pa.array(clean)})


def _platt(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn values into log odds: logistic regression by Newton steps."""
    x, solution = np.stack([values, np.ones(len(values))], 1), np.zeros(2)
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ solution, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * solution)
        solution = solution + np.clip(step, -5, 5)
    return float(solution[0]), float(solution[1])


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Model:
    """Learn from the texts whose ``labels`` row says toxic 1 or 0.

    At most TRAINING_TEXTS labelled keys are used, those with the smallest hashes, and of
    their texts every word.  Null labels and texts are left out.  When a class is
    missing, the model gives every text that class's rate.
    """
    known = labels.filter("toxic in (0, 1)").select(key, F.col("toxic").cast("int").alias("toxic"))
    share = 1.1 * TRAINING_TEXTS / max(known.count(), 1)
    if share < 1:  # of many labels, only those that may be chosen are sorted
        known = known.filter(F.xxhash64(key) < int(share * 2**64) - 2**63)
    chosen = known.orderBy(F.xxhash64(key), key).limit(TRAINING_TEXTS)
    texts = docs.select(key, "text").filter("text is not null").join(F.broadcast(chosen), key).select("text", "toxic").cache()
    totals = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        texts.unpersist()
        return Model(np.zeros(_SYMBOLS**3), 0.0, 0.0, float(np.log((bad + 0.5) / (good + 0.5))))
    expected = (F.col("toxic") + F.col("clean")) * (bad / (bad + good))
    counts = (texts.mapInArrow(_word_counts, "word string, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .withColumn("lift", (F.col("toxic") - expected) / F.sqrt(expected + 1)).cache())
    usual = counts.filter("length(word) <= 100")  # the first machine's words pass through one process
    suspects = usual.orderBy(F.desc("lift"), "word").limit(SUSPECT_WORDS).toPandas()
    others = usual.orderBy(F.xxhash64("word"), "word").limit(OTHER_WORDS).toPandas()
    others = others[~others["word"].isin(suspects["word"])]
    # The others stand for all words that are no suspects.
    stand_for = (counts.count() - len(suspects)) / max(len(others), 1)
    machine = _train_words(pd.concat([suspects.assign(share=1.0), others.assign(share=stand_for)]))
    solution = _correct(machine, counts)
    counts.unpersist()
    triples, bias = machine.triples(solution), float(solution[-1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"value": pa.array(text_values(batch.column("text"), triples, bias)),
                                   "toxic": batch.column("toxic")})

    seen = texts.mapInArrow(score, "value double, toxic int").toPandas()
    texts.unpersist()
    return Model(triples, bias, *_platt(seen["value"].to_numpy(), seen["toxic"].to_numpy()))


def score_texts(docs: DataFrame, model: Model, *keep: str | Column, name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic to the columns ``keep`` of each row, as the column ``name``.

    A null or empty text has the score of one whose worst word is an average one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col("text").alias("__text"))
    kept = [f for f in rows.schema.fields if f.name != "__text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "__text"):
            values = text_values(batch.column("__text"), known.triples, known.bias)
            chance = 1 / (1 + np.exp(-np.clip(known.slope * values + known.offset, -30, 30)))
            yield pa.record_batch([*(batch.column(f.name) for f in kept), pa.array(chance)],
                                  [*(f.name for f in kept), name])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(score, f"{columns}, `{name}` double")
