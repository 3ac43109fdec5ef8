"""A ledger of quality rules: measure once, decide later.

Every text is measured once and every rule evaluated once; the failures are stored
as bits of one number beside the measurements. A policy is a mask of the rules that
count, so a new version of a policy, or the effect of dropping a rule, needs only
bit operations on the ledger and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Rules in the order of their bits: name, and the condition under which a text fails.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("repeated_lines", "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"),
    ("capitals", "2 * n_capitals > word_chars"),
    ("exclamations", "5 * n_exclamations > n_words"),
)
BASE = ("few_words", "repeated_words")
#: Which rules each version of the policy applies.
POLICIES = {1: BASE, 2: tuple(name for name, _ in RULES)}


def rule_bits(names: tuple[str, ...]) -> int:
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in names)


def _removed(text: str, characters: str) -> Column:
    """How many of the characters a text has."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements that the rules use to rows with a ``text`` (null counts as empty).

    ``n_words``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier line),
    ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_exclamations``, and
    ``n_repeat_words``: words within windows of eight words that occur twice or more.
    """
    rows = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn(
        "_words", F.filter(F.split("_text", SPACES), lambda w: w != ""))
    rows = rows.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("_windows", F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words") - WINDOW + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))).otherwise(F.expr("cast(array() as array<bigint>)")))
    # most texts repeat no window; only the others sort theirs to find which
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    alike = lambda j, k: F.coalesce(F.get("_sorted", j)["h"] == F.get("_sorted", k)["h"], F.lit(False))
    rows = rows.withColumn("_repeats", F.array_sort(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("_sorted") - 1), lambda j: alike(j, j - 1) | alike(j, j + 1)),
        lambda j: F.get("_sorted", j)["i"])))
    covered = F.aggregate(
        "_repeats", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"), (i + WINDOW).alias("end")))["n"]
    measured = {
        "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "word_chars": F.length("_text") - _removed("_text", " \t\n\x0b\f\r"), "n_symbols": _removed("_text", "#*$%&|<>"),
        "n_capitals": _removed("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "n_exclamations": _removed("_text", "!"),
        "n_repeat_words": F.coalesce(F.when(F.col("_sorted").isNotNull(), covered), F.lit(0))}
    return rows.withColumns({k: v.cast("long") for k, v in measured.items()}).drop(
        "_text", "_words", "_lines", "_windows", "_sorted", "_repeats")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, all measurements, and ``failures`` by bit."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, condition) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs.select("doc_id", "text")).drop("text").withColumn("failures", failures)


def passes(version: int) -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(POLICIES[version]))) == 0


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that only it removes."""
    mask = rule_bits(POLICIES[version])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("docs"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_bits((name,))).alias("bit")) for name in POLICIES[version]])
    return (patterns.select("failed", "docs", F.explode(rules).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("only_this_rule")))
