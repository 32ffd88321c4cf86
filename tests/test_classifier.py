"""The verifier classifier, checked by held-out accuracy on the stored pages."""

import os

from pyspark.sql import functions as F

from quaywise.operators.classify import SCRAPER_LIST, allow_list
from quaywise.plans import classifier
from quaywise.plans.pages import current_service_rows
from quaywise.sources.stored import read_table


def test_held_out_accuracy_beats_majority(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = current_service_rows(spark, root)
    allowed = allow_list(read_table(spark, root, "verifier_lists"), SCRAPER_LIST)
    data = classifier.training_set(rows.select("verifier").distinct(), allowed)
    train, test = data.randomSplit([0.7, 0.3], seed=11)
    model = classifier.fit(train)
    scored = classifier.score(model, test).withColumn(
        "pred", (F.col("p_state_operator") >= classifier.THRESHOLD).cast("double"))
    stats = scored.agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("acc"),
                       F.avg("label").alias("pos")).collect()[0]
    majority = max(stats.pos, 1 - stats.pos)
    assert stats.acc >= 0.9
    assert stats.acc >= majority


def test_variant_spellings_are_flagged(spark):
    # Made-up operator names for the test.
    allowed = spark.createDataFrame([("PT NUSA PORTS (Persero)",), ("PT NUSA PORTS Cab. Timur",)], "verifier string")
    seen = spark.createDataFrame(
        [("PT NUSA PORTS (Persero)",), ("pt  nusa ports (persero)",), ("PT NUSA PORTS Cab. Barat",),
         ("CV LAUT JAYA",), ("PT PANDU MAKMUR",), ("KOPERASI BAHARI",)], "verifier string")
    model = classifier.fit(classifier.training_set(seen, allowed))
    scored = classifier.score(model, seen.withColumn("norm", classifier.normalise(F.col("verifier"))))
    p = {r.verifier: r.p_state_operator for r in scored.collect()}
    assert p["pt  nusa ports (persero)"] > 0.5
    assert p["CV LAUT JAYA"] < 0.5


def test_a_branch_is_flagged_by_models_that_did_not_see_it(spark):
    """Made-up operators: branches of one are listed but for one, which other folds know nothing about."""
    branches = [f"PT NUSA PORTS Cab. {place}" for place in "Timur Barat Utara Selatan Tengah Hulu Hilir Muara Tanjung Teluk".split()]
    others = [f"{kind} {name}" for kind in ("CV", "KOPERASI", "PT PANDU") for name in "LAUT OMBAK ANGIN KARANG".split()]
    allowed = spark.createDataFrame([(b,) for b in branches[1:]], "verifier string")
    seen = spark.createDataFrame([(v,) for v in branches + others], "verifier string")
    names = seen.join(allowed, "verifier", "left_anti").withColumn("norm", classifier.normalise(F.col("verifier")))
    found = {r.verifier: r.p_state_operator for r in classifier.out_of_sample(names, classifier.training_set(seen, allowed)).collect()}
    assert found.keys() == {branches[0], *others}
    assert found[branches[0]] > classifier.THRESHOLD > max(found[v] for v in others)
