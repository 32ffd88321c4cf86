"""Collocations, ranked search and fingerprints against brute force on small made-up tables with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaywise.llm import collocations, fingerprints, search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, `Rank` string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = "a b c d e É\x01 f- gg Hh 12 the The of".split(" ")
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",\r"]) for _ in range(n))
    rows = [(i, text(rng.randint(1, 60)), rng.choice(["en", "de", None]), "x") for i in range(400)]
    rows += [rows[7]] * 40 + [(900, None, "en", None), (901, "", None, None), (902, " \t.", "fr", None), (None, "the a b", "en", None), (903, "of the a " * 4000, "de", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def phrases_by_counting(rows, least, longest, most):
    counts, words = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for p in candidates.keys() - within:
            score, k = min((1000 * own[p] * words[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, p.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize(("least", "longest", "most"), [(3, 5, 50), (20, 3, 2000)])
def test_collocations_equal_counting(docs, empty, least, longest, most):
    got = collocations.collocations(docs, least=least, longest=longest, most=most)
    want = sorted(phrases_by_counting([(r.lang, r.text) for r in docs.collect()], least, longest, most))
    assert want and sorted(map(tuple, got.collect())) == want
    assert collocations.collocations(empty).count() == 0


def test_parts_at_the_ends_of_a_range_are_not_abandoned():
    places = [np.array(p) for p in ([0, 0, 1, 1, 1], [2, 3, 2, 2, -1])]
    parts = lambda ends: sorted(collocations.equal_parts(places, np.array([1, 1, 2, 1, 5]), 3, np.array(ends)))
    assert parts([False] * 5) == [(2, 1, 8), (2, 2, 3)]
    assert parts([True] + [False] * 4) == [(0, 1, 2), (0, 2, 1), (2, 1, 8), (2, 2, 3)]


def ranking_by_scoring_all(docs, items, best):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = [(key, Counter(t)) for key, text in docs if (t := terms(text))]
    n, total = len(found), sum(c.total() for _, c in found)
    often = Counter(t for _, c in found for t in c)
    for item, text in items:
        scores = []
        for key, c in found:
            m = 50 + 50 * c.total() * n // total
            gains = (math.floor(1000 * math.log((2 * n + 2) / (2 * often[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scores.append((-sum(gains), key is not None, key))
        for rank, (score, _, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1):
            yield item, rank, key, -score


def test_search_equals_scoring_all_documents(spark, docs, empty):
    items = [(i, " ".join(random.Random(i).choices("a b É\x01 f- gg HH 12 the unknown".split(" "), k=5))) for i in range(20)] + [(50, None), (51, "?!")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = sorted(map(tuple, search.search(docs, queries, best=7).collect()), key=repr)
    want = sorted(ranking_by_scoring_all([(r.doc_id, r.text) for r in docs.collect()], items, 7), key=repr)
    assert want and got == want
    assert search.search(empty, queries).count() == search.search(docs, queries.limit(0)).count() == 0


def test_fingerprints_estimate_shared_shingles(spark, empty):
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (1, 4, 30, 300, 3000) for _ in range(12)]
    rows = [(" ".join(t), " \n".join(t), " ".join(t[: -len(t) // 4] + ["new"] * (len(t) // 4))) for t in texts] + [(None, "", " ")]
    df = spark.createDataFrame(rows, "text string, same string, edited string")
    for name in ("text", "same", "edited"):
        df = fingerprints.with_fingerprint(df, name, f"of_{name}")
    found = df.select("text", "edited", fingerprints.as_text(F.col("of_text")).alias("a"), fingerprints.as_text(F.col("of_same")).alias("b"), fingerprints.likeness(F.col("of_text"), F.col("of_edited")).alias("near")).collect()
    assert all(r.a == r.b and len(r.a) == (256 if r.text else 0) for r in found) and found[-1].near == 1
    shingles = lambda text: {tuple(w[i : i + 5]) for w in [text.split()] for i in range(max(1, len(w) - 4))}
    errors = [r.near - len(shingles(r.text) & shingles(r.edited)) / len(shingles(r.text) | shingles(r.edited)) for r in found[:-1]]
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.2
    assert fingerprints.with_fingerprint(empty, out="Text").columns == ["doc_id", "lang", "Rank", "Text"]
