"""Quality rules by robust multivariate outliers.

Texts of one language and source have alike statistics. For each such group a
minimum-covariance-determinant estimate finds the centre and spread of its most
concentrated three quarters; texts far from the centre, by Mahalanobis distance,
are rejected.

The estimate is refined in concentration steps. A step sorts no rows: it sums the
moments of each group by narrow classes of distance, and takes classes from the
nearest on until they hold the wanted share. So a group of any size costs each
task a few hundred sums.

Few texts say little about their source. Each source's estimate is therefore mixed
with that of its language, and counts for more the more texts it rests on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.llm import frames
from quaywise.llm.statistics import COUNTS, SHARES, measured

#: Statistic, its transformation, and the spread below which differences don't count: the unit of distance.
TRAITS = {
    "word_length": (lambda c: F.log(F.greatest(c, F.lit(0.1))), 0.04),
    "symbols": (F.sqrt, 0.1),
    "bare_marks": (F.sqrt, 0.1),
    "capitals": (lambda c: F.log(c + 0.02), 0.25),
    "marks": (lambda c: F.log(c + 0.05), 0.15),
    "new_words": (lambda c: F.log(c + 0.05), 0.05),
    "dup_lines": (F.sqrt, 0.25),
}
P = len(TRAITS)
PAIRS = [(i, j) for i in range(P) for j in range(i, P)]
SHARE = 0.75
#: Makes the covariance of the nearest three quarters of normal data that of the whole.
WIDER = 1.4
#: Squared distance, in the units above, from which a text is an outlier.
FAR = 50.0
FEWEST_WORDS, MOST_REPEATED = 20, 30
CLASSES_PER_DOUBLING = 8
#: With so many texts a source's own estimate counts as much as that of its language.
EVEN = 100
MODEL = "grp bigint, centre array<double>, covariance array<double>, precision array<double>, spread double"


def traits(shares) -> F.Column:
    """The transformed statistics of a text, as an array."""
    return F.array([change(shares[SHARES.index(name)]) / unit for name, (change, unit) in TRAITS.items()])


def base_failed(counts) -> F.Column:
    """Too few words, or too many of them in repeated windows."""
    n, repeated = counts[COUNTS.index("n_words")], counts[COUNTS.index("n_repeat_words")]
    return (n < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED * n)


def _distance(x, centre, precision) -> F.Column:
    gap = [x[i] - centre[i] for i in range(P)]
    return sum(((1 if i == j else 2) * precision[k] * gap[i] * gap[j] for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))


def _solved(centre: np.ndarray, covariance: np.ndarray) -> tuple[list, list, list, float]:
    wider = covariance + np.eye(P)
    inverse = np.linalg.inv(wider)
    return centre.tolist(), [covariance[i, j] for i, j in PAIRS], [inverse[i, j] for i, j in PAIRS], float(np.linalg.slogdet(wider)[1])


def _first_guess(groups: pd.DataFrame) -> pd.DataFrame:
    """Medians, and spreads from quartiles."""
    out = []
    for row in groups.itertuples():
        q = np.array([list(getattr(row, f"q{i}")) for i in range(P)], dtype=float)
        out.append((row.grp, *_solved(q[:, 1], np.diag(((q[:, 2] - q[:, 0]) / 1.349) ** 2))))
    return pd.DataFrame(out, columns=["grp", "centre", "covariance", "precision", "spread"])


def _concentrated(classes: pd.DataFrame) -> pd.DataFrame:
    """Centre and spread of the nearest classes of distance; the last one taken counts in part."""
    classes = classes.sort_values("step")
    n = classes["n"].to_numpy(dtype=float)
    before = np.cumsum(n) - n
    weight = np.clip((SHARE * n.sum() - before) / n, 0, 1)
    total = (weight * n).sum()
    moment = lambda name: (weight * classes[name].to_numpy(dtype=float)).sum() / total
    centre = np.array([moment(f"s{i}") for i in range(P)])
    covariance = np.empty((P, P))
    for i, j in PAIRS:
        covariance[i, j] = covariance[j, i] = moment(f"s{i}_{j}") - centre[i] * centre[j]
    solved = _solved(centre, WIDER * covariance)
    return pd.DataFrame([(classes["grp"].iloc[0], *solved)], columns=["grp", "centre", "covariance", "precision", "spread"])


def _mixed(sources: pd.DataFrame) -> pd.DataFrame:
    """The estimate of each source, moved towards that of its language the more, the fewer texts it has."""
    out = []
    for row in sources.itertuples():
        own = row.n / (row.n + EVEN)
        mix = lambda a, b, own=own: own * np.array(a, dtype=float) + (1 - own) * np.array(b, dtype=float)
        covariance = np.empty((P, P))
        for (i, j), value in zip(PAIRS, mix(row.covariance, row.wide_covariance), strict=True):
            covariance[i, j] = covariance[j, i] = value
        centre, _, precision, _ = _solved(mix(row.centre, row.wide_centre), covariance)
        out.append((row.lang, row.source, centre, precision))
    return pd.DataFrame(out, columns=["lang", "source", "centre", "precision"])


def _tighter(rows: DataFrame, model: DataFrame, tolerance: float) -> DataFrame:
    """One concentration step: the new estimate of groups that it makes tighter, the old one of the others."""
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(P)]
    sums += [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}_{j}") for i, j in PAIRS]
    near = rows.join(model, "grp").withColumn("d", _distance(F.col("x"), F.col("centre"), F.col("precision")))
    step = F.floor(F.log2(F.greatest("d", F.lit(0.0)) + 0.01) * CLASSES_PER_DOUBLING).cast("int")
    classes = near.groupBy("grp", step.alias("step")).agg(F.count("*").alias("n"), *sums)
    new = classes.groupBy("grp").applyInPandas(_concentrated, MODEL)
    names = [c for c in new.columns if c != "grp"]
    both = model.select("grp", F.struct(*names).alias("old")).join(new.select("grp", F.struct(*names).alias("new")), "grp")
    better = F.col("new.spread") < F.col("old.spread") - tolerance
    return both.select("grp", F.when(better, F.col("new")).otherwise(F.col("old")).alias("best"), better.alias("moved")).select("grp", "best.*", "moved")


def fit(stats: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fit the estimates; ``stats`` is a stored table of (lang, source, x) with x from ``traits``.

    Returns (lang, source, centre, precision) for every language and source, nulls being values of their own.
    Concentration steps go on as long as one lowers some group's log-determinant by more than ``tolerance``; it cannot
    fall below 0, so they end.
    """
    own, wide = F.xxhash64("lang", "source", F.lit("own")).alias("grp"), F.xxhash64("lang", F.lit("language")).alias("wide")
    groups = frames.saved(stats.groupBy("lang", "source").agg(F.count("*").alias("n")).select("lang", "source", "n", own, wide), "outlier-groups")
    rows = frames.saved(stats.select(F.explode(F.array(own, wide)).alias("grp"), "x"), "outlier-traits")
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(P)]
    guess = rows.groupBy("grp").agg(*quartiles)
    model = frames.saved(guess.mapInPandas(lambda it: map(_first_guess, it), MODEL), "outlier-model")
    moved = True
    while moved:
        step = frames.saved(_tighter(rows, model, tolerance), "outlier-model")
        moved, model = not step.where("moved").isEmpty(), step.drop("moved")
    language = model.select(F.col("grp").alias("wide"), F.col("centre").alias("wide_centre"), F.col("covariance").alias("wide_covariance"))
    sources = groups.join(model, "grp").join(language, "wide").select("lang", "source", "n", "centre", "covariance", "wide_centre", "wide_covariance")
    return sources.mapInPandas(lambda it: map(_mixed, it), "lang string, source string, centre array<double>, precision array<double>")


def judged(stats: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``distance`` (squared) and ``kept`` to rows that have lang, source, counts and x."""
    model = model.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "centre", "precision")
    joined = stats.join(model, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    distance = _distance(F.col("x"), F.col("centre"), F.col("precision"))
    with_distance = joined.withColumn("distance", distance).drop("_lang", "_source", "centre", "precision")
    return with_distance.withColumn("kept", ~base_failed(F.col("counts")) & (F.col("distance") <= FAR))


def document_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """(keep..., lang, source, counts, x) of documents; only the text goes through Python."""
    docs = docs.select(*keep, "lang", "source", measured("text").alias("_m"))
    return docs.select(*keep, "lang", "source", F.col("_m.counts").alias("counts"), traits(F.col("_m.shares")).alias("x"))


def without_outliers(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    ``docs`` has text, lang and source. Null texts count as empty and fail for having no words; null languages and
    sources are groups of their own; repeated rows are judged alike and all stay or all go; an empty table gives an
    empty one; other columns, whatever their names, are carried along.
    """
    model = fit(frames.saved(document_statistics(docs).select("lang", "source", "x"), "outlier-statistics"))
    whole = docs.select(frames.packed(docs).alias("_doc"), "text", "lang", "source")
    return frames.restored(judged(document_statistics(whole, "_doc"), model).where("kept"), docs)
