"""Corpus operators on small made-up tables, against brute force or exact round trips."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendwise import session
from lendwise.llm import contamination, language, likelihood, mixing, overlap, repeats, sharding, toxicity, vectors, warc
from lendwise.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdegiklmnorstu") for _ in range(pick.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up: plain, empty, null and repeated texts, near copies, a shared passage and a very long word."""
    out = {i: _prose(i, 120) for i in range(20)}
    base = out[0].split()
    out |= {20: None, 21: "", 22: " \n\t", 23: "two words", 24: "TWO words", 25: out[3], 26: "x" * 50_000}
    out[27] = " ".join([*base[:60], "changed", *base[61:]])
    out[28] = _prose(99, 50) + " " + " ".join(base[30:70]) + " " + _prose(98, 50)
    out[29] = " ".join(["again and"] * 40)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None, "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, texts, empty):
    found, seen = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}, set()
    for i, text in sorted(texts.items()):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(words), len(gone), kept), i
    assert repeats.remove_repeats(empty).count() == 0


def test_similar_documents(docs, texts, empty):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.group_similar(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert overlap.group_similar(empty).count() == 0


def test_contamination(spark, docs, texts, empty):
    passage = " ".join(texts[5].split()[40:60])
    items = spark.createDataFrame([(1, passage.upper()), (2, "two, WORDS!"), (3, None), (4, "...")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.measure(docs, items).collect()}
    assert found[5]["items"] == ["1"] and found[5].n_hit == 20 and found[5].contaminated
    assert {i for i, r in found.items() if r.n_hit} == {5, 23, 24}
    assert contamination.measure(empty, items).count() == 0
    assert contamination.measure(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_phrase_index_is_written_in_small_parts(spark):
    path = session.work_path(spark, "long-texts")
    texts = spark.range(4, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b "), 1_000_000).alias("text"))
    assert contamination.build_index(texts, path).count() == 4
    files = [Path(f.removeprefix("file://").removeprefix("file:")) for f in spark.read.parquet(path).inputFiles()]
    assert sum(pq.ParquetFile(f).metadata.num_row_groups for f in files) >= 2  # a group is held in memory


def test_phrases_in_proximity(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red very green blue"), (3, "blue green red")], "doc_id long, text string")
    index = contamination.build_index(docs, session.work_path(spark, "near"))
    phrases = next(contamination.phrase_blocks(spark.createDataFrame([("a", "red green blue")], "item_id string, text string")))
    assert contamination.find_phrases(index, phrases).count() == 1
    assert contamination.find_phrases(index, phrases, slop=1).count() == 2


def test_vectors(spark):
    pick = random.Random(1)
    rows = [(i, [pick.gauss(0, 1) for _ in range(8)], i % 2) for i in range(60)]
    rows += [(60 + i, [x * 3 + pick.gauss(0, 0.1) for x in rows[i][1]], i % 2) for i in range(20)]
    rows += [(90, rows[0][1], 0), (91, rows[0][1], None), (92, None, 0), (93, [0.0] * 8, 0), (94, [float("nan")] * 8, 0), (95, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    sound = [r for r in rows if r[1] and r[2] is not None and sum(x * x for x in r[1]) > 0]

    def cosine(a, b):
        dot = lambda x, y: sum(p * q for p, q in zip(x, y, strict=True))
        return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5

    links = {r[0]: sum(s[0] != r[0] and s[2] == r[2] and cosine(r[1], s[1]) >= 0.93 for s in sound) if r in sound else 0 for r in rows}
    found = {r.vec_id: r for r in vectors.link_vectors(table).collect()}
    assert {i: r.n_links for i, r in found.items()} == links
    assert found[90].component_id == 0 and not found[90].kept and found[92].kept
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_language(spark, docs, empty):
    known = [(i, ("the then this " if i % 2 else "der das dann ") * 5, "en" if i % 2 else "de") for i in range(10)]
    model = language.learn(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "this then"), (2, "das DANN"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(asked, model, "doc_id").collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {r.doc_id: r.text for r in language.identify(asked, model, "doc_id", "text").collect()}[2] == "das DANN"
    nothing = language.identify(docs, language.learn(empty), "doc_id")
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_toxicity_tolerates_inserted_characters(spark, empty):
    # Made-up sentences; the insult is the only word that tells the labels apart.
    rows = [(i, _prose(i, 12) + (" idiot" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.drop("toxic"), table.drop("text"))
    asked = [(1, "such an idiot"), (2, "such an id-iot"), (3, "you i d i o t"), (4, "a lemon"), (5, None), (6, "")]
    found = {r.doc_id: r.score for r in toxicity.score_texts(
        spark.createDataFrame(asked, "doc_id long, text string"), model, "doc_id").collect()}
    assert min(found[1], found[2], found[3]) > max(found[4], found[5], found[6])
    assert toxicity.learn(empty, table.drop("text").limit(0)).slope == 0
    named = table.withColumn("score", F.lit("own"))
    assert toxicity.score_texts(named, model, *named.columns, name="toxicity").columns == [*named.columns, "toxicity"]


def test_mixing(docs, texts, empty):
    assert mixing.targets([10, 10, 80], [5, 2, 1]) == pytest.approx([30, 30, 40])
    found = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(r.taken <= 3 * r["size"] for r in found)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.repeat_documents(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_every_shard_of_a_mix_draws_by_the_targets(spark):
    words = [128 * 60_000] * 8
    slots = mixing.draw_blocks(spark, words, words)
    counts = slots.groupBy("shard").pivot("source_no", list(range(8))).count().fillna(0).drop("shard").toPandas().to_numpy()
    expected = counts.sum(axis=1, keepdims=True) / 8
    assert abs(counts - expected).max() < 6 * (expected.max() * 7 / 8) ** 0.5  # six standard deviations of a random draw
    assert len(set(map(tuple, counts))) > 100  # drawn, not dealt evenly
    assert slots.distinct().count() == slots.select("source_no", "block").distinct().count() == 480_000


def test_sharding(docs, empty):
    rows = sharding.number_slots(sharding.assign_shards(docs, 4)).collect()
    assert {r.shard for r in rows} <= {0, 1, 2, 3} and len(rows) == 30
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text, r.shard) == r.shard
    assert sharding.assign_shards(empty).count() == 0


def test_smallest_capacity_is_optimal():

    def fits(sizes, shards, capacity):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= shards

    pick = random.Random(3)
    for _ in range(50):
        sizes = [pick.randint(1, 30) for _ in range(pick.randint(1, 12))]
        best = next(c for c in range(max(sizes), sum(sizes) + 1) if fits(sizes, 3, c))
        assert sharding.smallest_capacity(np.array(sizes), 3) == best
        shard = sharding.cut(np.array(sizes), 3)
        assert (np.diff(shard) >= 0).all() and np.bincount(shard, sizes).max() <= best


def test_likelihood_sums_over_all_segmentations(docs, empty):
    pieces = likelihood.read_pieces()
    number = {p: i for i, p in enumerate(pieces.begins.tolist())}

    def log(piece):
        import numpy as np
        state = np.zeros(1, np.uint64)
        for c in likelihood._characters([piece]):
            state = likelihood._extend(state, c)
        place = number.get(int(state[0]))
        return None if place is None or pieces.number[place] < 0 else pieces.logs[pieces.number[place]] + pieces.go

    def total(text):
        import math
        return 1.0 if not text else sum(math.exp(log(text[:k])) * total(text[k:]) for k in range(1, len(text) + 1) if log(text[:k]) is not None)

    import math
    assert likelihood.word_logs(["hello"], pieces)[0] == pytest.approx(math.log(total("▁hello")) + pieces.stop)
    found = likelihood.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(found) == 30 and all(r.score <= 0 for r in found)
    assert likelihood.score_texts(empty, F.lit(True)).count() == 0


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ b\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://c", None), (4, "http://d", ""), (5, "x", "y" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, session.work_path(spark, "warc"), "2020-01-01T00:00:00Z")
    found = {int(r.key): r for r in warc.read_archives(files).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: "1", 4: "2", 5: None}
    assert bytes(found[1].payload).decode() == "<p>é</p>" and found[3].payload is None and found[3].payload_bytes == 9
    with pytest.raises(ValueError):
        warc.parse_record(warc.record_bytes(1, "u", b"abc", "wrong", 3, None, "d"))


def test_archives_keep_pages_that_share_an_id(spark):
    # Made up: two pages with the id 2, one of them equal to page 1, the other with html of its own, and a repeated row.
    pages = [(1, "u", "same"), (2, "u", "same"), (2, "v", "own html"), (3, "w", "twice"), (3, "w", "twice")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, session.work_path(spark, "warc"), "2020-01-01T00:00:00Z")
    found = list((int(r.key), r.refers_to, bytes(r.payload or b"").decode()) for r in warc.read_archives(files).collect())
    assert sorted(found, key=repr) == sorted([(1, None, "same"), (2, "1", ""), (2, None, "own html"), (3, None, "twice"), (3, None, "twice")], key=repr)


def test_pipeline_stages_keep_columns(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    out = corpus_pipeline.run(spark, base)
    assert out.columns[-1] == "shard" and 0 < out.count()


def test_toxicity_gradient_equals_differences():
    words = split_words(pa.array(["idiot lemon id-iot a über x"]))
    pick = np.random.default_rng(3)
    toxic, clean = pick.integers(0, 4, 6), pick.integers(0, 4, 6)
    triples = pick.normal(0, 0.3, 64**3)
    loss, constant, fall = toxicity._slope(words, toxic, clean, triples, 0.1)
    assert (toxicity._slope(words, toxic, clean, triples, 0.1 + 1e-6)[0] - loss) / 1e-6 == pytest.approx(-constant, rel=1e-3)
    for place in np.flatnonzero(fall)[:20]:
        moved = triples.copy()
        moved[place] += 1e-6
        assert (toxicity._slope(words, toxic, clean, moved, 0.1)[0] - loss) / 1e-6 == pytest.approx(-fall[place], rel=1e-3, abs=1e-4)
