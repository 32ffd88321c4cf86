"""Learn which unlisted verifier spellings belong to the state operator.

Exact allow-list matching misses spellings of listed operators (other case,
extra spaces, a new branch name). Distinct verifier spellings on current pages
are normalised; a normalised spelling is a positive example when a listed name
normalises to it. A logistic regression over word and word-pair features
scores every unlisted spelling, and those with a high score are flagged as
allow-list gaps. Names are dealt into folds, and each is scored by a model of the
other folds, so that none is judged by a model that learned its own label.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.text import collapse_ws
from quaywise.operators.classify import SCRAPER_LIST, allow_list
from quaywise.plans.pages import current_service_rows
from quaywise.session import run_dir
from quaywise.sources.stored import read_table

FEATURES = 1 << 16
THRESHOLD = 0.5
FOLDS = 5


def normalise(c):
    return F.upper(collapse_ws(c))


def training_set(spellings: DataFrame, allowed: DataFrame) -> DataFrame:
    """(norm, label): distinct normalised spellings, positive when a listed name shares the norm."""
    listed = allowed.select(normalise(F.col("verifier")).alias("norm")).distinct().withColumn("label", F.lit(1.0))
    seen = spellings.select(normalise(F.col("verifier")).alias("norm")).where(F.col("norm") != "").distinct()
    return seen.join(listed, "norm", "full").select("norm", F.coalesce("label", F.lit(0.0)).alias("label"))


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="norm", outputCol="words", pattern="[^A-Za-z0-9]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES),
        LogisticRegression(maxIter=100, regParam=0.01, labelCol="label", featuresCol="features"),
    ])


def fit(train: DataFrame) -> PipelineModel:
    return pipeline().fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.withColumn("p_state_operator", vector_to_array("probability")[1])


def fold(norm) -> F.Column:
    return F.pmod(F.xxhash64(norm), F.lit(FOLDS))


def out_of_sample(names: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score ``names`` (with a column norm), each by a model fitted to the labelled names of the other folds."""
    scored = [score(fit(labelled.where(fold("norm") != i)), names.where(fold("norm") == i)) for i in range(FOLDS)]
    return reduce(DataFrame.unionByName, scored)


def verifier_operator_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Unlisted verifier spellings with the probability of being the state operator, from models that did not see them."""
    rows = current_service_rows(spark, root).where(F.col("verifier") != "")
    allowed = allow_list(read_table(spark, root, "verifier_lists"), SCRAPER_LIST)
    stored = posixpath.join(run_dir(spark, "verifier_names"), "spellings")
    rows.groupBy("verifier").agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(stored)
    spellings = spark.read.parquet(stored)
    unlisted = spellings.join(allowed, "verifier", "left_anti").withColumn("norm", normalise(F.col("verifier")))
    return out_of_sample(unlisted, training_set(spellings, allowed)).select(
        "verifier", "norm", "n_rows", "p_state_operator",
        (F.col("p_state_operator") >= THRESHOLD).alias("flagged"),
    )
