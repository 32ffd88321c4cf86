"""Corpus operators on small made-up tables, against brute force, public tokenizer libraries and exact round trips."""

import json
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quaywise.llm import interpolation, language, near_duplicates, outliers, phrases, prefix_bpe, quality, quotations, sharding, statistics, token_counts
from quaywise.llm.merges import PIECES, pieces

WORDS = [a + b for a in "ba de fi go ku la me ni ro su ta vo".split() for b in "ran tel mis pod ker lun".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with odd rows: nulls, empty and blank texts, repeated rows, copies and a very long text."""
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(25, 60)), "xx", f"s{i % 2}", 1) for i in range(60)]
    edited = rows[0][1].split()
    edited[3] = "altered"
    rows += [(100, rows[0][1], "xx", None, 1), (101, " ".join(edited), None, "s1", None), rows[5], rows[5], (102, None, None, None, None), (103, "", "xx", "s0", 0),
             (104, " \n\t", "xx", "s0", 3), (None, "... 123 !!", None, "s0", 9), (105, "wort " * 3000 + "ende", "xx", "s0", 9)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


TEXTS = ["", "a", " the  the\n\n x", "<|endoftext|>a", "don't I'LL é🙂　 \x85", "-" * 90, "ab" * 400, "  \n ", "1234 5,6"]


def test_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = token_counts.PieceCounts(json.load(open(path, encoding="utf-8"))), Tokenizer.from_file(path)
    assert [own.of(t) for t in TEXTS] == [len(library.encode(t, add_special_tokens=False).ids) for t in TEXTS]


def test_prefix_encoding_equals_the_library_after_edits_too():
    raw = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
    own = prefix_bpe.PrefixEncoder(prefix_bpe.vocabulary(raw))
    library = tiktoken.Encoding("own", pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""", mergeable_ranks=own.ids, special_tokens={})
    rng = random.Random(1)
    for text in TEXTS:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode_ordinary(text)
        assert prefix_bpe.decoded(own.encode(text), own.tokens) == text.encode()
        for _ in range(30):
            i = rng.randint(0, len(text))
            j, new = rng.randint(i, len(text)), rng.choice(["", " ", "'", "the\n", "é"])
            edited = prefix_bpe.EditableText(own, text)
            edited.replace(i, j, new)
            assert edited.ids == library.encode_ordinary(text[:i] + new + text[j:])


def test_shards_are_even_and_complete(docs, empty):
    rows = sharding.shuffled(docs.withColumn("Slot", F.lit("taken")), 7, seed=3).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert len(rows) == docs.count() and all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffled(empty, 3).count() == 0


def test_large_urns_are_drawn_like_small_ones():
    rng = np.random.default_rng(0)
    large = [sharding.hypergeometric(rng, 3 * 10**9, 10**9, 1000) for _ in range(3000)]
    assert abs(np.mean(large) - 750) < 2 and abs(np.std(large) - 13.7) < 0.8
    assert sorted(sharding.permuted(np.arange(1000), 1000, 5)) == list(range(1000))


def test_repeated_words_match_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert statistics.repeated_words(words) == len(hit)


def test_outliers_go_and_plain_texts_stay(spark, docs, empty):
    junk = spark.createDataFrame([(900, " ".join(f"{w}***" for w in WORDS), "xx", "s0", 1)], SCHEMA)
    kept = {r.doc_id for r in outliers.without_outliers(docs.union(junk)).collect()}
    assert set(range(60)) <= kept and not kept & {102, 103, 104, 105, 900}
    assert outliers.without_outliers(empty).count() == 0


def test_quality_scores_rise_with_quality(spark):
    rng = np.random.default_rng(1)
    rows = [([float(x) for x in rng.normal(k, 1, len(statistics.SHARES))], k) for k in (0, 1) for _ in range(400)]
    model = quality.fit(spark.createDataFrame(rows, "shares array<double>, label int"))
    score = model.score(np.array([s for s, _ in rows]))
    assert score[400:].mean() > 0.9 > 0.1 > score[:400].mean() and score.min() >= 0 and score.max() <= 1
    assert quality.fit(spark.createDataFrame([], "shares array<double>, label int")).score(np.zeros((1, len(statistics.SHARES)))) == [0.5]


def test_language_model_matches_brute_force_unigrams(docs, empty):
    rows = {r.doc_id: r for r in interpolation.scored(docs, F.col("doc_id") < 30).collect()}
    tokens = {r.doc_id: [*(r.text or "").lower().split(), None] for r in docs.collect()}
    seen = [w for r in docs.where("doc_id < 30").collect() for w in [*(r.text or "").lower().split(), None]]
    for key in (0, 45, 102, 103):
        want = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in tokens[key])
        assert rows[key].train_tokens == len(seen) and abs(rows[key].base_score - want) < 1e-9 and np.isfinite(rows[key].score)
    assert interpolation.scored(empty, F.lit(True)).count() == 0


def test_copies_of_held_out_texts_do_not_move_the_weights(spark, monkeypatch):
    rng, seen, learned = random.Random(7), [], interpolation.learned
    monkeypatch.setattr(interpolation, "learned", lambda cells, *rest: seen.append(cells) or learned(cells, *rest))
    texts = [sentence(rng, 30) for _ in range(200)]
    held_out = [t for t in texts if xxhash.xxh3_64_intdigest(t.lower().encode()) % interpolation.HELD_OUT == 0]
    for more in ([], [held_out[0], held_out[0].upper().replace(" ", "  ")] * 20):
        interpolation.scored(spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string"), F.lit(True))
    once, copied = (sorted(map(tuple, cells.to_numpy().tolist())) for cells in seen)
    assert once == copied and sum(n for *_, n in once) == 31 * len(held_out)


def test_ngram_buckets_keep_their_size_as_the_corpus_grows(docs, monkeypatch):
    seen, totals = [], interpolation._totals
    monkeypatch.setattr(interpolation, "_totals", lambda blocks, buckets: seen.append(totals(blocks, buckets)) or seen[-1])
    scores = lambda: sorted((str(r.doc_id), r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in interpolation.scored(docs, F.lit(True)).collect())
    want = scores()
    monkeypatch.setattr(interpolation, "BUCKET_GRAMS", 100, raising=False)
    assert scores() == want
    few, many = (t.select("bucket").distinct().count() for t in seen)
    assert few == 16 and many >= sum(len((r.text or "").split()) + 1 for r in docs.collect()) / 100


def test_phrases_match_brute_force_and_near_ones_with_slack(spark, docs, empty):
    texts = {r.doc_id: phrases.words(r.text) for r in docs.collect()}
    item = docs.where("doc_id = 7").first().text
    items = spark.createDataFrame([("a", item), ("b", "Wort ende"), ("c", None), ("d", sentence(random.Random(99), 12))], "item_id string, text string")
    index = phrases.index(docs)
    found = {r.key: r for r in phrases.occurrences(index, items).collect()}
    assert found[7]["items"] == ["a"] and [tuple(s) for s in found[7].spans] == [(0, len(texts[7]))]
    assert found[105]["items"] == ["b"] and [tuple(s) for s in found[105].spans] == [(2999, 3001)]
    assert {k for k, r in found.items() if r["items"]} == {7, 105}
    moved = item.split()
    near = spark.createDataFrame([("a", " ".join(moved[:5] + ["inserted"] + moved[5:9]))], "item_id string, text string")
    assert not any(r["items"] for r in phrases.occurrences(index, near, slack=1).collect())
    swapped = spark.createDataFrame([("a", " ".join([moved[1], moved[0], *moved[2:10]]))], "item_id string, text string")
    assert {r.key for r in phrases.occurrences(index, swapped, slack=1).collect() if r["items"]} == {7}
    assert phrases.without_contaminated(empty, items).count() == 0


def test_phrase_index_holds_few_words_at_once():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=400)) for _ in range(100)]  # made up
    batch = pa.RecordBatch.from_pydict({"key": range(5000), "text": texts * 50})
    tracemalloc.start()
    try:
        indexed = sum(sum(s.column("lengths")[0].as_py()) for s in phrases.segments([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert indexed == 5000 * 400
    assert peak < 30e6


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(8)
    other = [w[::-1] + "u" for w in WORDS]
    rows = [(sentence(rng, 9), "one") for _ in range(60)] + [(" ".join(rng.choices(other, k=9)), "two") for _ in range(60)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    names, scores = model.predict([sentence(rng, 12), " ".join(rng.choices(other, k=12)), None, "12 !?"])
    assert names == ["one", "two", "und", "und"] and scores[0] > 0.5 and scores[2] == 0
    assert language.fit(empty).predict(["text"])[0] == ["und"]


def test_near_copies_share_a_class(docs, empty):
    found = {r.doc_id: r.class_id for r in near_duplicates.with_class(docs).collect()}
    assert found[100] == found[101] == 0 and found[102] == found[103] and found[9] == 9
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and sum(r.doc_id == 5 for r in kept.collect()) == 1
    assert near_duplicates.one_of_each(empty).count() == 0


def test_weighted_similarity_matches_its_definition():
    rng = random.Random(5)
    for _ in range(50):
        a, b = ({k: rng.randint(1, 4) for k in rng.sample(range(12), 8)} for _ in range(2))
        x, y = ({k: v / sum(d.values()) for k, v in d.items()} for d in (a, b))
        want = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in x | y) for d in x.keys() & y)
        arrays = [np.array(v) for d in (a, b) for v in (sorted(d), [d[k] for k in sorted(d)])]
        assert abs(near_duplicates.similarity(*arrays) - want) < 1e-12


def test_quoted_messages_form_a_conversation(spark):
    """The messages are made up for this test."""
    first, second = "Shall we meet on Friday?\n\nBring the charts.", "Friday is fine.\n\nI have no charts."
    rows = [(1, first), (2, "On Monday A wrote:\n> Shall we  meet on friday?\n\n" + second), (3, "> > Bring the charts.\n> I have no charts.\nI do."), (4, "Unrelated"), (5, None)]
    got = {r.id: r for r in quotations.linked(spark.createDataFrame(rows, "id long, text string"), "id", "id").collect()}
    assert [got[i].parent for i in range(1, 6)] == [None, 1, 2, None, None]
    assert [got[i].conversation for i in range(1, 6)] == [1, 1, 1, 4, 5] and got[3].depth == 2
    assert got[2].body == second and got[3].body == "I do."


def places(spark, rows, schema="id long, text string, at long"):
    found = quotations.linked(spark.createDataFrame(rows, schema), "id", "at").collect()
    return {r.id: (r.parent, r.conversation, r.depth) for r in found}


def test_messages_with_repeated_keys_do_not_quote_in_a_circle(spark):
    """The messages are made up for this test."""
    rows = [(1, "Red fish swim.", 1), (1, "> Blue birds fly.\nYes.", 9), (2, "Blue birds fly.", 5), (2, "> Red fish swim.\nNo.", 3), (2, "> Red fish swim.\nNo.", 3), (None, "Red fish swim.", 0), (3, None, None)]
    assert places(spark, rows) == {1: (None, 1, 0), 2: (1, 1, 1), 3: (None, 3, 0), None: (None, None, 0)}
    assert places(spark, []) == {}


def test_partly_quoted_paragraphs_and_shared_texts_find_their_original(spark):
    """The messages are made up: 3 quotes one line of a paragraph; 13 and 23 quote an equal short text out of two conversations."""
    rows = [(1, "We sail at noon.\nBring warm clothes.\nThe pier is closed.", 1), (3, "A, Monday:\n> Bring warm clothes.\nHow warm?", 3)]
    for k, topic in ((10, "Shall we paint the boat?"), (20, "Is the harbour open?")):
        rows += [(k + 1, topic, k + 1), (k + 2, f"> {topic}\nYes.", k + 2), (k + 3, f"They said:\n> > {topic}\n> Yes.\nGood.", k + 3)]
    found = places(spark, rows)
    assert found[3] == (1, 1, 1) and found[13] == (12, 11, 2) and found[23] == (22, 21, 2)


def test_pipeline_stages_chain(spark, docs, empty, tmp_path):
    spark.createDataFrame([("a", docs.where("doc_id = 7").first().text)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for start in (docs, empty):
        left = start
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, left, str(tmp_path)).write.parquet(out := str(tmp_path / f"{start is docs}{i}"))
            left = spark.read.parquet(out)
            assert i == 4 or left.columns == start.columns
        kept = {r.doc_id for r in left.collect()}
        assert (start is empty and not kept) or (set(range(8, 60)) <= kept and 7 not in kept and 102 not in kept and left.where("not exact").isEmpty())


def test_pipeline_hands_few_texts_at_a_time_to_python(spark, docs):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    try:
        for given, most in ((10_000, 500), (0, 500), (70, 70)):
            spark.conf.set(corpus_pipeline.BATCH_ROWS, given)
            corpus_pipeline.known_language(spark, docs, "")
            found = [r.n for r in spark.range(0, 1200, 1, 1).mapInArrow(sizes, "n long").collect()]
            assert sum(found) == 1200 and max(found) == most
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, before)


def test_pieces_cover_the_text():
    assert all("".join(PIECES.findall(t)) == t for t in TEXTS) and re.sub(r"\S", "", "a b") == " "


def test_ascii_texts_split_alike():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("aZ09 '\t\n\r\x0b\x0c\x1c\x1f\x00-_.stredlvm", k=rng.randrange(20)))
        assert pieces(text) == PIECES.findall(text)


def test_sketches_differ_in_no_more_bits_than_texts_in_shingles():
    rng = np.random.default_rng(5)
    for size in (1, 30, 400, 5000):
        a = np.unique(rng.integers(0, 2**32, size, dtype=np.uint32))
        b = np.union1d(a[rng.random(len(a)) < 0.8], rng.integers(0, 2**32, size // 10, dtype=np.uint32))
        bits = near_duplicates.odd_bits(a) ^ near_duplicates.odd_bits(b)
        assert len(bits) * 64 == near_duplicates.SKETCH_BITS
        assert int(np.bitwise_count(bits.view(np.uint64)).sum()) <= len(np.setxor1d(a, b))
