"""Score texts by the probability that a subword model gives them.

The pieces come from an existing tokenizer's vocabulary.  A word may be cut into
pieces in many ways; its probability is the sum over all of them, by a forward
recursion over the lattice in log space, so no single segmentation has to be right.
Pieces never cross words, so a text's probability is the product of its words'.

The vocabulary's own scores only begin the model.  Each piece's weight is estimated
anew from the words of the training texts, first on frequent words, then on all.
Words seen in training also keep part of their observed frequency; the lattice
covers what that leaves, the share of words never seen before.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise import session
from lendwise.llm.words import SPACED, mix, owners, slices, split_words, take_words

#: A word is sent to all tasks when it makes up more than one in this many tokens, so at most as many words are.
FREQUENT = 200_000
#: Passes over the most frequent words before the one over all words.
WARM_UP, WARM_UP_WORDS = 3, 20_000
#: Share of a group's own word frequencies in its model; the rest are those of all groups.
OWN = 0.9
_BEGIN = "▁"


class Pieces(NamedTuple):
    """A vocabulary with log probabilities; the last one is that of spelling a byte.

    Pieces are found by hashes of their beginnings: ``number`` has the piece that a
    beginning completes, or -1.
    """

    begins: np.ndarray
    number: np.ndarray
    logs: np.ndarray
    stop: float  #: log probability that a word ends after a piece
    go: float  #: and that it goes on


def _extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + characters + np.uint64(1))


def _characters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


def read_pieces(path: str | None = None) -> Pieces:
    """Load a sentencepiece vocabulary; by default the one in the folder TOKENIZER_DIR.

    Its scores are ranks, so pieces begin with weights that fall with their rank.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [-model.get_score(i) for i in usual]
    weights = np.append(1 / (10 + np.argsort(np.argsort(scores, kind="stable"), kind="stable")), 0.01)
    begins: dict[int, int] = {}
    for number, i in enumerate(usual):
        state = np.zeros(1, np.uint64)
        for character in _characters([model.id_to_piece(i)]):
            state = _extend(state, character)
            begins.setdefault(int(state[0]), -1)
        begins[int(state[0])] = number
    found = sorted(begins.items())
    return Pieces(np.array([h for h, _ in found], np.uint64), np.array([n for _, n in found]),
                  np.log(weights / weights.sum()), math.log(0.3), math.log(0.7))


class Lattice(NamedTuple):
    """All pieces in some words, those that end first coming first.

    Steps hold pieces of one length that end at one place of their words, so no two
    of a step belong to one word.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    log: np.ndarray
    steps: np.ndarray  #: where each step begins
    first: np.ndarray  #: the position before each word
    last: np.ndarray  #: and that after it


def lattice(words: list[str], pieces: Pieces) -> Lattice:
    """Find all pieces in the words; a character without a piece of its own is spelled in bytes."""
    sizes = np.array([len(w) + 1 for w in words])
    text = _characters([_BEGIN + w for w in words])
    last = np.cumsum(sizes + 1) - 1
    first = last - sizes
    place = np.arange(len(text)) + np.repeat(np.arange(len(words)), sizes)  # the position before each character
    inside = place - np.repeat(first, sizes)
    left = np.repeat(sizes, sizes) - inside
    at, state, length, found = np.arange(len(text)), np.zeros(len(text), np.uint64), 0, []
    while len(at):
        state = _extend(state, text[at + length])
        length += 1
        near = np.minimum(np.searchsorted(pieces.begins, state), len(pieces.begins) - 1)
        known = pieces.begins[near] == state
        number = np.where(known, pieces.number[near], -1)
        full = number >= 0
        found.append((at[full], np.full(full.sum(), length), number[full], pieces.logs[number[full]] + pieces.go))
        if length == 1:
            odd = np.flatnonzero(~full)
            spelled = 1 + (text[odd] > 0x7F).astype(int) + (text[odd] > 0x7FF) + (text[odd] > 0xFFFF)
            found.append((odd, np.ones(len(odd), np.int64), np.full(len(odd), len(pieces.logs) - 1),
                          spelled * (pieces.logs[-1] + pieces.go - math.log(256))))
        more = known & (left[at] > length)
        at, state = at[more], state[more]
    at, length, number, log = (np.concatenate(x) for x in zip(*found, strict=True))
    step = (inside[at] + length) * 64 + length
    order = np.argsort(step, kind="stable")
    at, length, step = at[order], length[order], step[order]
    steps = np.append(np.flatnonzero(np.append(True, step[1:] != step[:-1])), len(step))
    return Lattice(place[at], place[at] + length, number[order], log[order], steps, first, last)


def forward(paths: Lattice) -> np.ndarray:
    """Log probability of all ways to reach each position from the beginning of its word."""
    reach = np.full(paths.last[-1] + 1, -np.inf)
    reach[paths.first] = 0
    for begin, end in zip(paths.steps[:-1].tolist(), paths.steps[1:].tolist(), strict=True):
        to = paths.end[begin:end]
        reach[to] = np.logaddexp(reach[to], reach[paths.start[begin:end]] + paths.log[begin:end])
    return reach


def word_logs(words: list[str], pieces: Pieces) -> np.ndarray:
    """Natural log of each word's probability over all its segmentations."""
    if not words:
        return np.empty(0)
    paths = lattice(words, pieces)
    return forward(paths)[paths.last] + pieces.stop


def expected_pieces(words: list[str], pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in the words; the last entry counts the words."""
    paths = lattice(words, pieces)
    reach = forward(paths)
    part = np.exp(reach[paths.start] + paths.log - reach[paths.end])
    share = np.zeros(len(reach))  # of the segmentations that pass each position
    share[paths.last] = 1
    for begin, end in zip(paths.steps[-2::-1].tolist(), paths.steps[:0:-1].tolist(), strict=True):
        part[begin:end] *= share[paths.end[begin:end]]
        share[paths.start[begin:end]] += part[begin:end]
    return np.append(np.bincount(paths.piece, part, len(pieces.logs)), len(words))


def _reweigh(pieces: Pieces, counts: np.ndarray) -> Pieces:
    used, words = counts[:-1] + 0.01, counts[-1] + 1
    stop = words / (words + used.sum())
    return pieces._replace(logs=np.log(used / used.sum()), stop=math.log(stop), go=math.log(1 - stop))


def _counts(groups: int):
    """The distinct words of each slice, with their numbers in the training texts of each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), SPACED, lower=True)
            if len(words.offsets) > 1:
                hashes, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
                group = batch.column("group").to_numpy()[owners(words.bounds)]
                some = group >= 0
                n = np.bincount(place[some] * groups + group[some], minlength=len(first) * groups).reshape(-1, groups)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), take_words(words, first).strings().cast(pa.string()),
                                       *(pa.array(n[:, i]) for i in range(groups))],
                                      ["hash", "word", *(f"n{i}" for i in range(groups))])

    return count


def _sums(known: np.ndarray, values: np.ndarray):
    """Per document, the sums of ``values`` over the words ``known``, and a row for each other word to look up.

    A row of sums has no word; a number of its own as ``hash`` spreads these rows when words are looked up.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, size, keys = split_words(batch.column("text"), SPACED, lower=True), batch.num_rows, batch.column("key")
            owner = owners(words.bounds)
            hashes, place = np.unique(words.hashes(), return_inverse=True)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            there = known[at] == hashes
            value = np.where(there[:, None], values[at], 0.0)
            total = np.stack([np.bincount(owner, column[place], size) for column in value.T], 1)
            apart = mix(np.arange(size, dtype=np.uint64) + (hashes[0] if len(hashes) else np.uint64(size)))
            yield pa.record_batch([keys, pa.array(apart.view(np.int64)), pa.array(np.diff(words.bounds)),
                                   pa.ListArray.from_arrays(np.arange(0, total.size + 1, total.shape[1], dtype=np.int32), total.ravel())],
                                  ["key", "hash", "n", "sums"])
            rare = np.flatnonzero(~there[place])
            if len(rare):
                pair, n = np.unique(owner[rare] * len(hashes) + place[rare], return_counts=True)
                yield pa.record_batch([keys.take(pa.array(pair // len(hashes))), pa.array(hashes[pair % len(hashes)].view(np.int64)),
                                       pa.array(n), pa.nulls(len(pair), pa.list_(pa.float64()))], ["key", "hash", "n", "sums"])

    return add


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", group: str = "lang",
                vocabulary: str | None = None) -> DataFrame:
    """The log10 probability of each text, learning from the rows for which ``learn`` holds.

    Word frequencies are learned for each value of ``group``, null included; a text's
    probability is its mean over these models, weighted by their texts, so the group of a
    text to be scored isn't used.

    Returns one row for each key: key, n_tokens (words and one end), n_known (those seen
    in training), train_tokens, base_score (by smoothed word frequencies alone) and
    score (by the model).  A null text is an empty one: just an end.  Rows that share a
    key are scored as one text.
    """
    spark = docs.sparkSession
    work, context = session.work_path(spark, "likelihood"), spark.sparkContext
    learn = F.coalesce(learn, F.lit(False))
    texts = docs.filter(learn).groupBy(group).count().orderBy(F.desc("count"), group).collect()
    ends, groups = sum(r["count"] for r in texts), max(len(texts), 1)
    number = F.lit(-1)
    for i, row in enumerate(texts):
        number = F.when(learn & F.col(group).eqNullSafe(F.lit(row[group])), i).otherwise(number)
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"), number.cast("int").alias("group"))
    names = [f"n{i}" for i in range(groups)]
    (rows.mapInArrow(_counts(groups), "hash long, word string, " + ", ".join(f"{n} long" for n in names))
     .groupBy("hash").agg(F.min("word").alias("word"), *(F.sum(n).alias(n) for n in names)).write.parquet(f"{work}/words"))
    words = spark.read.parquet(f"{work}/words").withColumn("n", sum((F.col(n) for n in names), F.lit(0)))
    seen = words.filter("n > 0").agg(F.count("*").alias("distinct"), F.count(F.when(F.col("n") == 1, 1)).alias("once"),
                                     *(F.sum(n).alias(n) for n in names)).first()
    sizes = np.array([seen[n] or 0 for n in names], float)
    tokens, distinct = int(sizes.sum()) + ends, seen.distinct + (ends > 0)
    unseen = min(max(seen.once / max(tokens, 1), 1e-6), 0.5)  # the share of words met for the first time

    pieces, common = read_pieces(vocabulary), F.col("n") * FREQUENT > tokens
    frequent = [r.word for r in words.filter(common).orderBy(F.desc("n"), "word").limit(WARM_UP_WORDS).collect()]
    for _ in range(WARM_UP if frequent else 0):
        pieces = _reweigh(pieces, expected_pieces(frequent, pieces))
    first = context.broadcast(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(first.value.logs) + 1)
        for batch in batches:
            if batch.num_rows:
                counts += expected_pieces(batch.column("word").to_pylist(), first.value)
        some = np.flatnonzero(counts)
        yield pa.record_batch({"piece": pa.array(some), "n": pa.array(counts[some])})

    total = np.zeros(len(pieces.logs) + 1)
    expected = words.filter("n > 0").select("word").mapInArrow(expect, "piece long, n double")
    for row in expected.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row a piece
        total[row.piece] = row.n
    final = context.broadcast(_reweigh(pieces, total))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each word: 1 if it was seen, its base score, its log in each group."""
        for batch in batches:
            n = np.stack([batch.column(c).to_numpy() for c in names], 1)
            count = n.sum(1)
            spelled = math.log(unseen) + word_logs(batch.column("word").to_pylist(), final.value)
            share = OWN * n / np.maximum(sizes, 1) + (1 - OWN) * (count / max(tokens, 1))[:, None]
            with np.errstate(divide="ignore"):
                model = np.logaddexp(np.log((1 - unseen) * share), spelled[:, None]) / math.log(10)
            base = np.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))
            values = np.concatenate([(count > 0)[:, None], base[:, None], model], 1)
            yield pa.record_batch([batch.column("hash"), pa.array(count), pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())], ["hash", "n", "values"])

    words.select("hash", "word", *names).mapInArrow(value, "hash long, n long, values array<double>").write.parquet(f"{work}/values")
    values = spark.read.parquet(f"{work}/values")
    table = values.filter(common).toPandas()
    hashes = np.append(table["hash"].to_numpy(np.int64).view(np.uint64), np.uint64(0))  # never without an entry
    order = np.argsort(hashes)
    frequent_values = np.stack([*table["values"], np.zeros(groups + 2)])[order]
    kind = rows.schema["key"].dataType.simpleString()
    parts = rows.select("key", "text").mapInArrow(
        _sums(hashes[order], frequent_values), f"key {kind}, hash long, n long, sums array<double>")
    rare = values.filter(~common).select("hash", "values")
    joined = parts.join(rare, "hash", "left").select(
        "key", F.when(F.col("sums").isNotNull(), F.col("n")).otherwise(0).alias("n"),
        *(F.coalesce(F.col("sums")[i], F.col("n") * F.col("values")[i]).alias(f"s{i}") for i in range(groups + 2)))
    end_base = math.log10((ends + 0.1) / (tokens + 0.1 * (distinct + 1)))
    end_model = math.log10(max(ends, 0.1) / max(tokens, 1))
    logs = F.array(*(F.col(f"s{i + 2}") + math.log10(row["count"] / ends) for i, row in enumerate(texts))) if texts else F.array("s2")
    mean = F.array_max(logs) + F.log10(F.aggregate(
        logs, F.lit(0.0), lambda t, x: t + F.pow(F.lit(10.0), x - F.array_max(logs))))
    return (joined.groupBy("key").agg(F.sum("n").alias("n"), *(F.sum(f"s{i}").alias(f"s{i}") for i in range(groups + 2)))
            .select(F.col("key").alias(key), (F.col("n") + 1).alias("n_tokens"),
                    (F.round("s0").cast("long") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("s1") + end_base).alias("base_score"), (mean + end_model).alias("score")))
