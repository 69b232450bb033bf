"""Quality rules kept as a ledger: every rule is evaluated once and leaves one bit.

The ledger holds a document's measurements and the bits of the rules it
failed.  Policies are versioned sets of rules, so a new policy or an ablation
only masks and counts bits and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import BLANKS

#: Rule names with the condition under which a document fails.  The place in the list is the rule's bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "symbols": "5 * n_symbols > 2 * n_words",
    "capitals": "2 * n_upper > word_chars",
    "long_words": "word_chars > 20 * n_words",
}
#: Versions of the keep decision.  A document is kept if it fails none of the version's rules.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2": list(RULES),
}
WINDOW = 5


def _repeat_words(words: str, grams: str) -> Column:
    """Words covered by windows that occur more than once.

    Windows are sorted by their 64-bit hash, so equal ones are neighbours; the
    places of those windows, in order, then cover up to ``WINDOW`` words each.
    """
    return F.expr(f"""
        case when size({grams}) = size(array_distinct({grams})) then 0L else
        aggregate(array(array_sort(transform({grams}, (g, i) -> struct(g as g, i as i)))), 0L, (_, s) ->
          aggregate(array(sort_array(transform(filter(s, (e, k) ->
              e.g <=> get(s, k - 1).g or e.g <=> get(s, k + 1).g), e -> e.i))), 0L, (_, p) ->
            aggregate(transform(p, (x, k) -> least({WINDOW}, coalesce(get(p, k + 1) - x, {WINDOW}))), 0L,
                      (total, x) -> total + x)))
        end""")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct ``row`` beside the measurements of its text; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(F.struct("*").alias("row"), text.alias("text")).withColumn(
        "words", F.array_remove(F.split("text", f"[{BLANKS}]+"), "")).withColumn(
        "lines", F.expr(rf"filter(split(text, '\n'), x -> x rlike r'[^{BLANKS}]')"))
    window = ", ".join(f"get(words, i + {k})" for k in range(WINDOW))
    parts = parts.withColumn("grams", F.expr(
        f"case when size(words) < {WINDOW} then array() else"
        f" transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({window})) end"))
    without = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    return parts.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        without(f"[{BLANKS}]+").cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words("words", "grams").alias("n_repeat_words"),
        (F.length("text") - without(r"\p{Lu}+")).cast("long").alias("n_upper"))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Measurements and ``failed``, the bits of all failed rules, beside each input row (struct ``row``).

    Nulls count as empty texts; repeated rows are judged alike, and columns of
    any name are safe inside ``row``.
    """
    bits = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured(docs, text_col).withColumn("failed", bits.cast("long"))


def mask(policy: str) -> int:
    return sum(1 << bit for bit, name in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    Rows are counted by their bits first, so at most one row per combination
    of failed rules is shuffled.
    """
    combinations = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
                      for bit, name in enumerate(RULES) if name in POLICIES[policy]])
    return (combinations.select("bits", "count", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this")))
