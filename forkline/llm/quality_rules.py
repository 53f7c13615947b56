"""Text quality rules kept as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once and leaves one bit in ``failures`` beside the measurements it used. A policy is a
mask of bits, so a new policy, or the effect of leaving a rule out, is a bitwise operation over the ledger and
never reads the texts again. Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import unused
from forkline.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words")


def _rules() -> dict[str, Column]:
    """Failure condition of each rule over the measurements; a rule's bit is its position here."""
    c = F.col
    return {
        "few_words": c("n_words") < 10,
        "repeated_passages": 100 * c("n_repeat_words") > 20 * c("n_words"),
        "many_symbols": 10 * c("n_symbols") > c("n_words"),
        "repeated_lines": 10 * c("n_dup_lines") > 3 * c("n_lines"),
        "many_exclamations": 5 * c("n_exclamations") > c("n_words"),
        "odd_word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 20 * c("n_words")),
    }


RULES = ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "many_exclamations", "odd_word_length")
#: Rules that reject a text, by policy version.
POLICIES = {
    "v1": ("few_words", "repeated_passages"),
    "v2": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "many_exclamations"),
}


def policy_mask(policy: str) -> int:
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def _count(text: Column, chars: str) -> Column:
    rest = text
    for ch in chars:
        rest = F.replace(rest, F.lit(ch), F.lit(""))
    return (F.length(text) - F.length(rest)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements of ``text``; a null text counts as empty.

    ``n_repeat_words`` counts the words that lie in a five-word window found at least twice in the text. Windows
    are compared by hash; only texts in which some window repeats pay for sorting them. Columns of the same names
    in the input are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    w, own_lines = unused(docs, "_words"), unused(docs, "_lines")
    out = docs.withColumns({w: words, own_lines: lines})
    out = out.withColumns({
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS),
        "n_exclamations": _count(text, "!"),
        "n_lines": F.size(own_lines).cast("long"),
        "n_dup_lines": (F.size(own_lines) - F.size(F.array_distinct(own_lines))).cast("long"),
        w: F.transform(w, lambda x: F.xxhash64(x)),
    })
    window = F.transform(w, lambda h, i: F.xxhash64(h, *[F.get(w, i + k) for k in range(1, WINDOW)]))
    out = out.withColumn(w, F.when(F.size(w) >= WINDOW, F.slice(window, 1, F.size(w) - WINDOW + 1)))
    repeats = F.size(F.array_distinct(w)) < F.size(w)
    out = out.withColumn(w, F.when(repeats, F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter(w, lambda e, j: (e.h == F.get(w, j - 1).h) | (e.h == F.get(w, j + 1).h))
    out = out.withColumn(w, F.array_sort(F.transform(twice, lambda e: e.i)))
    covered = F.aggregate(
        F.transform(w, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(w, j + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(w, own_lines)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Add the measurements and ``failures``, a long with one bit per failed rule of ``RULES``."""
    rules = _rules()
    bits = [F.when(rules[name], F.lit(1 << k)).otherwise(F.lit(0)) for k, name in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """One row per rule of the policy: texts that fail it, and texts that only it rejects."""
    hit = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.groupBy(hit.alias("hit")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).alias("bit")) for r in POLICIES[policy]])
    each = counts.withColumn("r", F.explode(rules)).select("r.rule", "r.bit", "hit", "n")
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("hit").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("hit") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_this_rule"),
    )


def drop_low_quality(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """The documents that pass the policy, with their columns unchanged; null and empty texts have too few words and go."""
    ledger = rule_ledger(docs.select(F.struct("*").alias("_doc"), "text"))
    # A plain filter would be pushed below the measurements and repeat each of them inside itself.
    kept = ledger.select(F.explode_outer(F.when(passes(policy), F.array("_doc"))).alias("_doc"))
    return kept.where(F.col("_doc").isNotNull()).select("_doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of every document, with the verdict of the base rules (v1) and of the current policy (v2)."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", *MEASURES, "failures", (~passes("v1")).alias("base_failed"), passes("v2").alias("kept"))
