"""Find licence notices in texts with a positional index of their rare words.

The index holds each notice under the rarest of its mandatory words, with the word's
place in the notice.  How rare a word is follows from all texts.  A text's words are
looked up there; each one found tells where its notice would begin.  The notice's next
rare words must then stand at the same relative places, and finally all its mandatory
phrases, word for word.  The share of the notice's words that stand in place is its score.

All of it is one expression for each text, so nothing is shuffled but the word counts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rare words that must stand in place before the phrases are compared.
RARE_WORDS = 3
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Notice(NamedTuple):
    """A licence notice; its mandatory phrases are parts of its text."""

    label: str
    text: str
    phrases: tuple[str, ...]


#: Three short phrases that name a licence or a claim wherever they stand.
BASE_NOTICES = (
    Notice("cc-by", "cc by", ("cc by",)),
    Notice("gpl", "general public license", ("general public license",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
)

#: Sentences by which common licences are declared.
NOTICES = (
    Notice("agpl", "gnu affero general public license", ("affero general public license",)),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Notice("boost-1.0", "distributed under the boost software license version 1 0", ("boost software license",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("redistribution and use in source and binary forms",)),
    Notice("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Notice("cc-by-nd", "licensed under cc by nd", ("cc by nd",)),
    Notice("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Notice("cc0", "waived all copyright and related or neighboring rights", ("waived all copyright and related",)),
    Notice("epl", "made available under the terms of the eclipse public license", ("eclipse public license",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           ("permission to use copy modify", "for any purpose with or without fee")),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("permission is hereby granted free of charge", "obtaining a copy of this software")),
    Notice("mpl", "subject to the terms of the mozilla public license", ("mozilla public license",)),
    Notice("unlicense", "free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


def text_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case; null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _place(words: list[str], phrase: list[str]) -> int:
    return next(at for at in range(len(words)) if words[at: at + len(phrase)] == phrase)


def word_documents(docs: DataFrame, words: Sequence[str], text: str = "text") -> dict[str, int]:
    """In how many of the texts each of the given words stands; the result has a row a word at most."""
    known = F.array(*[F.lit(word) for word in words])
    found = docs.select(F.explode(F.array_intersect(text_words(F.col(text)), known)).alias("word"))
    return {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}


def build_index(notices: Sequence[Notice], documents: dict[str, int]) -> tuple[Column, list[str]]:
    """The notices, each as an entry under its rarest mandatory word, and these words."""
    entries, rarest = [], set()
    for notice in notices:
        words = re.findall(_WORD, notice.text)
        phrases = [re.findall(_WORD, phrase) for phrase in notice.phrases]
        places = [_place(words, phrase) for phrase in phrases]
        mandatory = sorted({at + i for at, phrase in zip(places, phrases, strict=True) for i in range(len(phrase))},
                           key=lambda at: (documents.get(words[at], 0), at))
        rarest.add(words[mandatory[0]])
        entries.append(F.struct(
            F.lit(words[mandatory[0]]).alias("word"), F.lit(mandatory[0]).alias("at"), F.lit(notice.label).alias("label"),
            F.array(*[F.struct(F.lit(words[at]).alias("word"), F.lit(at).alias("at")) for at in mandatory[:RARE_WORDS]]).alias("rare"),
            F.array(*[F.struct(F.lit(at).alias("at"), F.array(*map(F.lit, phrase)).alias("words"))
                      for at, phrase in zip(places, phrases, strict=True)]).alias("phrases"),
            F.array(*map(F.lit, words)).alias("words")))
    return F.array(*entries), sorted(rarest)


def _found(words: Column, index: Column, rarest: Sequence[str]) -> Column:
    """The notices in one text: label, the word where it begins and the share of its words in place."""
    looked_up = F.filter(F.transform(words, lambda word, at: F.when(word.isin(*rarest), F.struct(word.alias("word"), at.alias("at")))),
                         lambda hit: hit.isNotNull())
    candidates = F.flatten(F.transform(looked_up, lambda hit: F.transform(
        F.filter(index, lambda entry: entry["word"] == hit["word"]),
        lambda entry: F.struct((hit["at"] - entry["at"]).alias("start"), entry.alias("notice")))))

    def stands(candidate: Column) -> Column:
        start, notice = candidate["start"], candidate["notice"]
        return (F.forall(notice["rare"], lambda rare: F.get(words, start + rare["at"]) == rare["word"])
                & F.forall(notice["phrases"], lambda phrase: F.slice(
                    words, F.greatest(start + phrase["at"], F.lit(0)) + 1, F.size(phrase["words"])) == phrase["words"]))

    def described(candidate: Column) -> Column:
        start, text = candidate["start"], candidate["notice"]["words"]
        same = F.filter(text, lambda word, at: F.get(words, start + at) == word)
        return F.struct(candidate["notice"]["label"].alias("label"), start.cast("long").alias("start"),
                        (F.size(same) / F.size(text)).alias("score"))

    return F.transform(F.filter(candidates, stands), described)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = BASE_NOTICES + NOTICES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The licence notices of each text: (key, n_words, notices).

    ``notices`` lists the label, the first word (from 0) and the score of each place where
    the mandatory phrases of a notice stand.  Where these aren't the notice's beginning, the
    first word may lie before the text, as a negative number.  Null and empty texts have no
    words and no notices; equal rows give equal results, and other columns are ignored.
    """
    mandatory = sorted({word for notice in notices for phrase in notice.phrases for word in re.findall(_WORD, phrase)})
    index, rarest = build_index(notices, word_documents(docs, mandatory, text))
    words = docs.select(F.col(key).alias("key"), text_words(F.col(text)).alias("words"))
    return words.select(F.col("key").alias(key), F.size("words").cast("long").alias("n_words"),
                        _found(F.col("words"), index, rarest).alias("notices"))
