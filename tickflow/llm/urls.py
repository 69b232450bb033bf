"""URL filtering by rules, and for all other URLs by two character language models.

URLs that a rule allows or blocks teach one model each.  Both are Markov
models of variable order: a character's chance given the two before it is
blended with its chance given one and none, the more so the less the longer
context is known.  A URL without a rule is blocked if the model of blocked
URLs explains it better, per character, than it does nearly all allowed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Host and start of the path, and the verdict for URLs that fit; the longest rule that fits wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Characters that the models tell apart, as 1 to 31; 0 stands for all others and for the start and the end.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_"
SYMBOLS = len(ALPHABET) + 1
#: Share of allowed URLs that the calibrated limit may block.
BLOCKED_SHARE = 0.01
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def parsed(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Struct ``row`` with the input row, and the URL's ``host`` and ``path``; both are empty without ``://``."""
    rest = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    cut = F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 1), F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", 2)
    return pages.select(
        F.struct("*").alias("row"),
        F.coalesce(F.translate(cut[0], _UPPER, _LOWER), F.lit("")).alias("host"),
        F.coalesce(cut[1], F.lit("")).alias("path"))


def rule(rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``; null if none does."""
    found = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        host, slash, path = name.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(name)).otherwise(found)
    return found


def _codes() -> Column:
    """The URL's characters as symbols, with two starts before and an end behind; digits count as 0."""
    text = F.translate(F.translate(F.concat("host", "path"), _UPPER, _LOWER), "123456789", "000000000")
    return F.concat(F.array(F.lit(0), F.lit(0)),
                    F.transform(F.split(text, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c))),
                    F.array(F.lit(0)))


def model(taught: DataFrame) -> DataFrame:
    """One row with ``ratios``: the log ratio (blocked to allowed) of every character after every two.

    ``taught`` has ``codes`` and ``blocked``.  The table has 32^3 entries,
    whatever the number of URLs.  Chances are smoothed after Witten and Bell:
    a context counts for the shorter one as often as it saw a new character.
    """
    threes = taught.select("blocked", F.explode(F.expr(
        f"transform(sequence(0, size(codes) - 3), i -> codes[i] * {SYMBOLS ** 2} + codes[i + 1] * {SYMBOLS} + codes[i + 2])")).alias("key"))
    counts = threes.groupBy("key").agg(F.count_if(~F.col("blocked")).alias("n0"), F.count_if("blocked").alias("n1"))
    grid = taught.sparkSession.range(SYMBOLS ** 3).selectExpr("cast(id as int) as key").join(counts, "key", "left").selectExpr(
        "key", f"key % {SYMBOLS} as c", f"int(key / {SYMBOLS}) % {SYMBOLS} as b", f"int(key / {SYMBOLS ** 2}) as a",
        "coalesce(n0, 0) as n0", "coalesce(n1, 0) as n1")
    for side in ("0", "1"):
        n = F.col("n" + side)
        over = lambda *keys: F.sum(n).over(Window.partitionBy(*keys))
        grid = grid.withColumn("bc", over("b", "c")).withColumn("one", over("c"))
        grid = grid.withColumn("new_b", F.sum((F.col("bc") > 0).cast("int")).over(Window.partitionBy("b")) / SYMBOLS)
        grid = grid.withColumn("new_ab", F.sum((n > 0).cast("int")).over(Window.partitionBy("a", "b")))
        grid = grid.withColumn("every", F.sum(n).over(Window.partitionBy(F.lit(0))))
        blend = lambda seen, total, new, shorter: F.when(total + new > 0, (seen + new * shorter) / (total + new)).otherwise(shorter)
        none = (F.col("one") + 1) / (F.col("every") + SYMBOLS)
        one = blend(F.col("bc"), over("b"), F.col("new_b"), none)
        grid = grid.withColumn("short", one).withColumn("p" + side, blend(n, over("a", "b"), F.col("new_ab"), F.col("short")))
    return grid.groupBy().agg(F.sort_array(F.collect_list(F.struct("key", F.log(F.col("p1") / F.col("p0")).alias("r")))).alias("s")).select(
        F.col("s.r").alias("ratios"))


def judge(pages: DataFrame, url_col: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """Judge every URL: struct ``row`` with the input row, ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``verdict`` is that of the longest rule that fits, else the models'.
    ``score`` is the mean log ratio per character.  A null URL or one without
    ``://`` has an empty host and path and is judged by the models like any
    other; if no URL has a rule of either kind, the rest is allowed.  Repeated
    rows are judged alike; an empty table gives an empty result.
    """
    known = parsed(pages, url_col).withColumn("rule", rule(rules))
    known = known.withColumn("ruling", F.coalesce(*[F.when(F.col("rule") == k, v) for k, v in rules.items()]))
    coded = known.withColumn("codes", _codes())
    # One half of the hosts teaches, the other half sets the limit on URLs that the models have not seen.
    coded = coded.withColumn("teaches", F.xxhash64("host") % 2 == 0)
    ratios = model(coded.where("ruling is not null and teaches").select("codes", (F.col("ruling") == "block").alias("blocked")))
    scored = coded.withColumn("ratios", ratios.scalar()).withColumn("score", F.expr(
        f"""aggregate(transform(sequence(0, size(codes) - 3), i ->
              ratios[codes[i] * {SYMBOLS ** 2} + codes[i + 1] * {SYMBOLS} + codes[i + 2]]), 0D, (s, x) -> s + x)
            / (size(codes) - 2)"""))
    limit = scored.where("ruling = 'allow' and not teaches").agg(F.greatest(
        F.lit(0.0), F.percentile_approx("score", 1 - BLOCKED_SHARE, 10_000)).alias("limit"))
    blocked = F.col("score") > limit.scalar()
    return scored.select("row", "host", "path", "rule", "score", F.coalesce(
        "ruling", F.when(blocked, "block").otherwise("allow")).alias("verdict"))
