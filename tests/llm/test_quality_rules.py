import random
import re

from pyspark.sql import functions as F

from forkline.llm.quality_rules import POLICIES, RULES, ablations, drop_low_quality, policy_mask, rule_ledger


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_measurements_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "é\u00a0ü 中文 # < >", "a\x1cb\x0bc"]
    texts += ["".join(rng.choice(["a", "b", "cc", "#", "\n", "! "]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").withColumns({"_words": F.lit(2), "_lines": F.lit(3)})
    for r in rule_ledger(docs).collect():
        assert (r["_words"], r["_lines"]) == (2, 3)
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == expected(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_policy_and_ablations_agree_with_the_ledger(spark):
    clean = "Plain words stand here in a row and none of them comes twice ."
    texts = [clean, "few words", "a b c d e " * 5, clean.replace(" ", " ## "), "wow !! " * 3 + clean.replace(" ", " !! ")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [0]
    ledger = rule_ledger(docs)
    failures = [r["failures"] & policy_mask("v2") for r in ledger.collect()]
    for r in ablations(ledger, "v2").collect():
        bit = 1 << RULES.index(r["rule"])
        assert (r["failed"], r["only_this_rule"]) == (sum(bool(f & bit) for f in failures), failures.count(bit))
    assert ablations(ledger, "v2").count() == len(POLICIES["v2"])
    assert drop_low_quality(docs.limit(0)).count() == 0
