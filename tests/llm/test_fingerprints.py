import random

from pyspark.sql import functions as F

from forkline.llm.fingerprints import fingerprint, likeness, slots_outside_band


def test_likeness_follows_shared_terms(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    base = [word() for _ in range(400)]
    texts = {"base": base, "same": base, "third": base[:267] + [word() for _ in range(133)], "other": [word() for _ in range(400)]}
    rows = [(k, "the " + " ".join(v)) for k, v in texts.items()] + [(f"n{i}", "the " + " ".join(word() for _ in range(50))) for i in range(100)]
    rows += [("empty", ""), ("null", None), ("common", "the the")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "name string, text string, fingerprint string")
    outside = slots_outside_band(docs)
    assert len(outside) >= 1
    prints = docs.withColumn("fingerprint", fingerprint("text", outside))
    base_print = prints.where("name = 'base'").select(F.col("fingerprint").alias("own"))
    own = base_print.first()["own"]
    near = {r["name"]: r["near"] for r in prints.withColumn("near", likeness("fingerprint", F.lit(own))).collect()}
    assert near["base"] == near["same"] == 1
    assert 0.3 < near["third"] < 0.8 and near["other"] < 0.2
    found = {r["name"]: r["fingerprint"] for r in prints.collect()}
    assert found["empty"] == found["null"] != found["common"]
    assert len(slots_outside_band(docs.limit(0))) == 0
