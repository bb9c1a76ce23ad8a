"""Rearrange texts for fill-in-the-middle training: prefix, suffix, then the middle.

A text may be cut after any of its tokens.  Where the tokens of all texts of a slice end
is kept as a compressed set of positions in containers of 65,536, each stored as sorted
places, as runs or as a bitmap, whichever is smallest.  The containers' running totals
lead from the number of a token to its container, and a select inside that one gives the
position, so both cuts of a text cost two short searches, however long it is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.words import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, so many are cut; of a hundred cut ones, so many have the suffix first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: The tokens of a text, and the characters before its cuts.
CUT = ["tokens", "first", "second"]
#: Positions of a container.
WIDTH = 1 << 16

_CODES = np.arange(256)
_LETTER = ((_CODES >= 0x41) & (_CODES <= 0x5A)) | ((_CODES >= 0x61) & (_CODES <= 0x7A))


class Places(NamedTuple):
    """Few positions: each of them."""

    places: np.ndarray

    def select(self, rank: np.ndarray) -> np.ndarray:
        return self.places[rank].astype(np.int64)


class Runs(NamedTuple):
    """Positions in a row: where each run begins, and how many stand before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, rank: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, rank, side="right") - 1
        return self.starts[run] + rank - self.before[run]


class Bitmap(NamedTuple):
    """Many positions: a bit for each place, and how many are set before each 64 of them."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, rank: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, rank, side="right") - 1
        ones = np.cumsum(np.unpackbits(self.bits.reshape(-1, 8)[block], axis=1, bitorder="little"), axis=1)
        return block * 64 + np.argmax(ones > (rank - self.before[block])[:, None], axis=1)


def _container(held: np.ndarray) -> Places | Runs | Bitmap:
    """The smallest container of the positions where ``held`` is true."""
    places = np.flatnonzero(held)
    begins = np.flatnonzero(np.append(True, np.diff(places) != 1)[: len(places)])
    if 4 * len(begins) <= min(2 * len(places), WIDTH // 8):
        return Runs(places[begins], begins)
    if 2 * len(places) <= WIDTH // 8:
        return Places(places.astype(np.uint16))
    bits = np.packbits(np.pad(held, (0, -len(held) % 64)), bitorder="little")
    counts = np.bitwise_count(bits.view(np.uint64)).astype(np.int64)
    return Bitmap(bits, np.cumsum(counts) - counts)


class Boundaries:
    """A compressed set of positions that finds its n-th member."""

    def __init__(self, held: np.ndarray):
        parts = [held[at: at + WIDTH] for at in range(0, len(held), WIDTH)]
        self.containers = [_container(part) for part in parts]
        self.totals = np.concatenate([[0], np.cumsum([np.count_nonzero(part) for part in parts], dtype=np.int64)])

    def select(self, rank: np.ndarray) -> np.ndarray:
        """The positions of the members with these numbers, counted from 0."""
        found = np.empty(len(rank), np.int64)
        container = np.searchsorted(self.totals, rank, side="right") - 1
        for number in np.unique(container):
            here = container == number
            found[here] = number * WIDTH + self.containers[number].select(rank[here] - self.totals[number])
        return found


def _cut(texts: pa.Array, draws: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The tokens of each text, and the characters before its first and its second cut."""
    data, bounds = text_bytes(texts)
    begins = (data & 0xC0) != 0x80  # one byte of each character
    bounds = np.concatenate([[0], np.cumsum(begins)])[bounds]
    letter = _LETTER[data[begins]]
    # Letters in a row are one token, any other character is one of its own.
    ends = np.append(~(letter[1:] & letter[:-1]), True)[: len(letter)]
    ends[bounds[1:][bounds[1:] > 0] - 1] = True
    before = np.concatenate([[0], np.cumsum(ends)])[bounds]
    tokens = np.diff(before)
    boundaries, cuts = Boundaries(ends), np.sort([draw % (tokens + 1) for draw in draws], axis=0)
    places = []
    for cut in cuts:
        some = cut > 0
        place = np.zeros(len(cut), np.int64)
        place[some] = boundaries.select((before[:-1] + cut - 1)[some]) + 1 - bounds[:-1][some]
        places.append(place)
    return tokens, *places


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in CUT]))
def token_cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Two cuts of each text at token ends, drawn by two numbers; in characters from its start."""
    found = []
    for part in slices(iter([pa.record_batch({"text": text, "one": one, "other": other})])):
        cut = _cut(part.column("text"), [part.column(name).to_numpy() for name in ("one", "other")])
        found.append(np.stack(cut))
    columns = np.concatenate(found or [np.empty((3, 0), np.int64)], axis=1)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], CUT)


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text in training form: (key, tokens, form, prefix_chars, middle_chars, output).

    Tokens are runs of ASCII letters and all other single characters.  The key alone draws
    the cuts and the form, so reruns agree and equal rows come out alike: ``psm`` has the
    prefix, the suffix and the middle, each behind its marker, ``spm`` the suffix first,
    and ``plain`` is the text as it is, with null lengths.  A null text counts as empty;
    empty texts and those that hold a marker stay plain.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.col(key).cast("string")).cast("binary"), 256)
    draws = [F.coalesce(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long"), F.lit(0)).alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), *draws)
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= CUT_PERCENT), "plain")
            .when(F.col("draw3") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    cut = rows.select("key", "text", form.alias("form"), token_cuts("text", "draw0", "draw1").alias("cut"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle, suffix = (
        F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first),
        F.substring("text", second + 1, F.char_length("text")))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    formed = F.col("form") != "plain"
    return cut.select(F.col("key").alias(key), F.col("cut.tokens").alias("tokens"), "form",
                      F.when(formed, first).alias("prefix_chars"), F.when(formed, second - first).alias("middle_chars"),
                      output.alias("output"))


def _between(text: Column, begin: str, end: str | None) -> Column:
    rest = F.substring(text, F.instr(text, begin) + len(begin), F.char_length(text))
    return rest if end is None else F.substring_index(rest, end, 1)


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    psm = F.concat(_between(output, PREFIX, SUFFIX), _between(output, MIDDLE, None), _between(output, SUFFIX, MIDDLE))
    spm = F.concat(_between(output, PREFIX, MIDDLE), _between(output, MIDDLE, None), _between(output, SUFFIX, PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
