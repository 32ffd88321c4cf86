"""Language identification with a blended-spectrum string kernel.

The kernel of two texts is the number of character n-grams (one to three, in
lower case) that both contain, over the geometric mean of how many each has. A
bounded sample of labelled texts is fitted by one-versus-rest ridge regression on
its kernel with a few landmark texts (the Nyström approximation). As scores are
linear in the n-grams present, landmarks and weights fold into one matrix, and a
batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm import frames

#: N-grams are numbered by hash; presence then takes 4 KB per text.
BINS = 1 << 15
SAMPLE, LANDMARKS, RIDGE = 6000, 400, 1e-4
UNKNOWN = "und"
#: Score from which a prediction outweighs the language that a document claims.
CLEAR = 0.9
AT_ONCE = 64


def present(text: str) -> np.ndarray:
    """Numbers of the character n-grams of a whole text, possibly repeated."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    one = c * np.uint32(2654435761) + np.uint32(1)
    two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(2246822519) + np.uint32(2)
    three = (two[:-1] ^ (one[2:] >> np.uint32(5))) * np.uint32(3266489917) + np.uint32(3)
    return np.concatenate([one, two, three]) >> np.uint32(17)


def presence(texts: list[str]) -> np.ndarray:
    """One row per text with a 1 for each n-gram it has, scaled to unit length: products of rows are kernels."""
    rows = np.zeros((len(texts), BINS), dtype=np.float32)
    for row, text in zip(rows, texts, strict=True):
        row[present(text)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # n-grams by languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text, and its part of all languages' positive scores."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if self.languages:
            known = [i for i, text in enumerate(texts) if has_letter(text)]
            for start in range(0, len(known), AT_ONCE):
                at = known[start : start + AT_ONCE]
                out = np.maximum(presence([texts[i] for i in at]) @ self.weights, 1e-6)
                best = out.argmax(axis=1)
                scores[at] = out.max(axis=1) / out.sum(axis=1)
                for i, b in zip(at, best, strict=True):
                    names[i] = self.languages[b]
        return names, scores


def solve(texts: np.ndarray, languages: list[str], landmarks: int = LANDMARKS) -> Model:
    """Fit presence rows (bits) and their languages."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((BINS, 0), dtype=np.float32))

    def unit(rows: np.ndarray) -> np.ndarray:
        x = np.unpackbits(rows, axis=1).astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    own = np.array(languages)
    turns = [np.flatnonzero(own == name) for name in names]
    order = [int(t[k]) for k in range(max(map(len, turns))) for t in turns if k < len(t)]
    marks = unit(texts[order[:landmarks]])
    to_marks = np.concatenate([unit(texts[i : i + 256]) @ marks.T for i in range(0, len(texts), 256)]).astype(float)
    among = (marks @ marks.T).astype(float)
    y = (own[:, None] == np.array(names)).astype(float)
    weight = 1 / np.maximum(1, y.sum(axis=0))[y.argmax(axis=1)]  # languages count alike, however many texts they have
    left = (to_marks * weight[:, None]).T @ to_marks + RIDGE * len(names) * (among + 1e-3 * np.eye(len(among)))
    alpha = np.linalg.solve(left, (to_marks * weight[:, None]).T @ y)
    return Model(names, (marks.T @ alpha).astype(np.float32))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit to rows of (text, lang); those with a null language or no letter teach nothing.

    At most ``sample`` different texts are used, alike many per language as far as there are: those whose hashes are
    lowest, which the order or number of rows and copies does not change. The driver gets 4 KB for each.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n")).limit(sample).collect()}
    if not sizes:
        return solve(np.zeros((0, BINS // 8), dtype=np.uint8), [])
    each = -(-sample // len(sizes))
    share = F.create_map([F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, 2 * each / n))])[F.col("lang")]
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            row = np.zeros(BINS, dtype=np.uint8)
            row[present(text)] = 1
            rows.append(np.packbits(row).tobytes() if has_letter(text) else None)
        return pd.Series(rows, dtype="object")

    chosen = labelled.select("lang", "text", (place / share).alias("place")).where("place < 1")
    # Spark would copy the function into the filter on its result, and read each text twice.
    chosen = chosen.select("lang", "place", bits.asNondeterministic()("text").alias("bits")).where("bits is not null").dropDuplicates(["lang", "bits"])
    rows = chosen.orderBy("place", "lang").limit(sample).collect()
    texts = np.frombuffer(b"".join(r.bits for r in rows), dtype=np.uint8).reshape(len(rows), BINS // 8)
    return solve(texts, [r.lang for r in rows])


def with_language(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Null texts and texts without a letter get ``und`` and 0; repeated rows are scored alike; columns that already have
    these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # 128 KB per language

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = shared.value.predict(list(texts))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    # Filters on the prediction must not predict again, either.
    added = df.withColumn(tmp := frames.spare(df, "_language"), predict.asNondeterministic()(F.col(frames.quoted(text))))
    rest = frames.replaced(added, "lang_pred", "score")
    return rest.select("*", F.col(tmp)["lang_pred"].alias("lang_pred"), F.col(tmp)["score"].alias("score")).drop(tmp)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents with a text in some language, with their own columns; lang is filled in and corrected.

    Learns from the documents that have a lang. Texts without a letter, null and empty ones go. A missing lang becomes the
    predicted one; so does a given one where the prediction is clear (a score of ``CLEAR``) and differs. If no document has
    a lang, none can be told and only texts without letters go. Repeated rows are treated alike; an empty table stays empty.
    """
    model = fit(docs.select("text", "lang"))
    told = with_language(docs.select(frames.packed(docs).alias("_doc"), "text", "lang"), model)
    told = told.where(F.col("lang_pred") != UNKNOWN if model.languages else F.col("text").rlike(r"\p{L}"))
    known = F.when(F.col("lang").isNull() | (F.col("score") >= CLEAR), F.nullif("lang_pred", F.lit(UNKNOWN))).otherwise(F.col("lang"))
    at = [c.lower() for c in docs.columns].index("lang")
    return frames.restored(told.select(F.col("_doc").withField(f"c{at}", known).alias("_doc")), docs)
