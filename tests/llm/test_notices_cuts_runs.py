"""Licence notices, fill-in-the-middle cuts and periodic runs, against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lendwise.llm import licenses, middles, periods, queries
from lendwise.llm.words import SPACED, split_words

# Made-up texts: notices at the edges and cut off, repeated rows, markers, other scripts, null and empty ones.
TEXTS = [
    (1, "All rights reserved."), (2, "CC-BY 4.0, cc by; Cc\nBY"), (3, "released under the MIT License"), (4, "MIT license"),
    (5, "general public"), (6, "GNU General Public License, version 3. General public license"), (7, None), (8, ""),
    (9, "rights reserved all"), (10, "…é All Rights Reserved é…" * 30), (11, "has a <S> marker"), (12, "x" * 70_000 + " 1 2 3"),
    (13, " \n\t"), (14, "日本語 text ünd 123"), (1, "All rights reserved."), (15, "so it goes " * 30), (16, "a " * 40 + "b " + "a " * 40),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that the operators make.
    rows = [(i, t, "k", 1, "n") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, words int, notices string").repartition(3)


@pytest.fixture()
def folder(docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    return scratch


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_short_notices_equal_a_plain_search(spark, folder):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}

    def plain(key, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                 if tuple(words[at: at + len(phrase)]) == phrase]
        places = [at for at, _ in found]
        return (key, len(words), len(found), min(places, default=None), max(places, default=None),
                ",".join(sorted({label for _, label in found})))

    rows = queries.find_licenses(spark, folder).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=repr) == sorted((plain(*t) for t in TEXTS), key=repr)
    labels = {r.doc_id: r.labels for r in rows}
    assert labels[3] == labels[4] == "mit" and labels[6] == "gpl,gpl-3.0" and labels[5] == labels[9] == ""
    score = {r.doc_id: r.score for r in rows}
    assert score[3] == 1 and 0 < score[4] < 1 and score[7] == 0
    assert queries.find_licenses(spark, f"{folder}/none").count() == 0


def test_notice_needs_all_its_phrases(spark):
    # Made up: the second text lacks one mandatory phrase, the third has a changed word between them.
    notice = licenses.Notice("own", "you may copy this and keep the credits", ("you may copy", "keep the credits"))
    texts = ["Now you may copy this and keep the credits!", "you may copy this and lose the credits", "you may copy that and keep the credits"]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [notice])
    assert {r.doc_id: [(n.start, n.score) for n in r.notices] for r in found.collect()} == {0: [(1, 1.0)], 1: [], 2: [(0, 7 / 8)]}


def test_middles_equal_a_plain_cut(spark, folder):
    def plain(key, text):
        text, digest = text or "", _sha(f"1:{key}")
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            return key, len(tokens), "plain", None, None, _sha(text), _sha(text)
        suffix_first = h[3] % 100 < 20
        out = f"<S>{suffix}<P>{prefix}<M>{middle}" if suffix_first else f"<P>{prefix}<S>{suffix}<M>{middle}"
        return key, len(tokens), "spm" if suffix_first else "psm", len(prefix), len(middle), _sha(out), _sha(text)

    rows = queries.fill_in_middle(spark, folder).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted((plain(*t) for t in TEXTS), key=repr)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert queries.fill_in_middle(spark, f"{folder}/none").count() == 0


def test_boundaries_in_every_kind_of_container():
    pick = np.random.default_rng(5)
    dense, sparse, rows = pick.random(middles.WIDTH) < 0.5, pick.random(middles.WIDTH) < 0.01, np.ones(middles.WIDTH, bool)
    rows[[5, 900]] = False
    empty, rest = np.zeros(middles.WIDTH, bool), pick.random(1000) < 0.5
    held = np.concatenate([dense, sparse, empty, rows, rest])
    boundaries = middles.Boundaries(held)
    assert [type(c) for c in boundaries.containers[:4]] == [middles.Bitmap, middles.Places, middles.Runs, middles.Runs]
    expected = np.flatnonzero(held)
    assert (boundaries.select(np.arange(len(expected))) == expected).all()


def _runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for lag in range(1, len(words) // 2 + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            start, length = at - lag, end - at + lag
            shorter = any(words[start + p: start + length] == words[start: start + length - p] for p in range(1, lag))
            if end > at and length >= max(12, 2 * lag) and not shorter:
                found.append((start, length, lag))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    pick, texts = random.Random(2), []
    for _ in range(1500):
        words = []
        while len(words) < pick.randint(0, 120):
            if words and pick.random() < 0.4:
                period = pick.randint(1, min(len(words), 40))
                for _ in range(pick.randint(1, 80)):
                    words.append(words[-period])
            else:
                words += [str(pick.randrange(pick.choice([1, 2, 4, 30]))) for _ in range(pick.randint(1, 15))]
        texts.append(words)
    split = split_words(pa.array([" ".join(words) for words in texts]), SPACED)
    start, length, period = periods.periodic_runs(split)
    text = np.searchsorted(split.bounds, start, side="right") - 1
    for number, words in enumerate(texts):
        own = text == number
        assert list(zip(start[own] - split.bounds[number], length[own], period[own], strict=True)) == _runs(words), words


def test_texts_without_their_runs(spark, docs):
    found = periods.collapse_runs(docs).collect()
    assert len(found) == len(TEXTS)
    texts = dict(TEXTS)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = _runs(words) if len(words) < 1000 else []
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(w for at, w in enumerate(words) if at not in gone)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
    summary = {r.doc_id: r for r in queries.summarize_runs(docs).collect()}
    assert (summary[15].start, summary[15].length, summary[15].period, summary[15].exponent_milli) == (0, 90, 3, 30_000)
    assert summary[7].n_runs == 0 and summary[7].start is None and summary[7].collapsed_sha256 == _sha("")
    assert summary[16].n_runs == 2
