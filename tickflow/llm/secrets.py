"""Secret scanning: known forms of credentials, and other strings that look random.

Known forms are found by pattern.  Beyond them, the encoding of every long
unbroken token is inferred from its characters.  A battery of tests asks
whether the token can be a random string of that encoding: whether its symbols
are uniform, and their order free of runs and of serial correlation.  For those
that can, the surprise is how much likelier the token is as such a string than
as ordinary text; text reaches a likelihood ratio of ``r`` with a chance of at
most ``1 / r``, at any length.  Which values count as findings is decided over
the whole corpus at once, separately by length, such that about one finding in
a thousand is ordinary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Patterns of the known forms.  Hexadecimal and access keys state their least length; the value that is
#: assigned is measured afterwards, since a short one still uses up its place in the text.
ASSIGN = r"((?i:password|passwd|secret|token|api_?key))[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)"
ASSIGN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Unbroken tokens that the randomness tests look at.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
#: Share of ordinary tokens among the findings.
FALSE_SHARE = 0.001
#: Encodings as patterns with their numbers of symbols; the first that fits is taken.  Padding is cut off before.
ENCODINGS = [("[0-9]+", 10), ("[0-9a-f]+", 16), ("[0-9A-F]+", 16), ("[a-z]+", 26), ("[A-Z]+", 26), ("[A-Z2-7]+", 32), ("[a-z2-7]+", 32),
             ("[A-Z0-9]+", 36), ("[a-z0-9]+", 36), ("[A-Za-z0-9]+", 62), (".*", 64)]
#: The tests' squared deviations from a random string, added up, that one random token in about a thousand exceeds.
DEVIATION = 22
#: Letters a to z in ten thousand of ordinary text, rounded over several European languages.
LETTERS = [800, 150, 310, 430, 1400, 130, 160, 280, 720, 40, 80, 450, 270, 750, 650, 210, 40, 660, 690, 710, 370, 120, 120, 20, 120, 70]
#: Chance in ordinary text that a small letter, capital, digit or other character (rows) is followed by each of these.
FOLLOWS = [[0.84, 0.03, 0.03, 0.10], [0.50, 0.40, 0.05, 0.05], [0.02, 0.02, 0.90, 0.06], [0.50, 0.15, 0.15, 0.20]]
#: Items of an array that are gone through together, and code points of a text.
STRETCH, PIECE = 128, 1024
#: Steps for each factor of ten in which values are counted, and their largest exponent.
STEPS, LARGEST = 10, 30


def _running(numbers: str, fold) -> str:
    """Running results over an array of whole numbers from 0 up, by an associative ``fold(x, y)``.

    Appending to an array copies it, so it is done for short stretches and
    for the stretches' results; the time stays in proportion to the array.
    """
    along = lambda items, value: f"""aggregate({items}, array(0), (done, item) -> concat(done, array({fold('element_at(done, -1)', value)})))"""
    return f"""transform(transform(array({numbers}), a -> transform(
        filter(sequence(0, size(a), {STRETCH}), at -> at < size(a)), at -> {along(f'slice(a, at + 1, {STRETCH})', 'item')})),
      parts -> transform(array({along('parts', 'element_at(item, -1)')}), before -> flatten(transform(
        parts, (part, k) -> transform(slice(part, 2, {STRETCH}), x -> {fold('get(before, k)', 'x')}))))[0])[0]"""


def _found(text: str, pattern: str, kind: int, keep: str = "true") -> Column:
    """Spans ``(start, kind, end, hit)`` of a pattern in code points.

    The text between the matches and the matches themselves alternate, so
    running totals of their lengths are the places.
    """
    places = _running("flatten(transform(gaps, (gap, i) -> array(length(gap), coalesce(length(get(hits, i)), 0))))", "{} + {}".format)
    return F.expr(f"""
      case when {text} rlike r'{pattern}' then filter(
        transform(array(split({text}, r'{pattern}', -1)), gaps -> transform(array(regexp_extract_all({text}, r'{pattern}', 0)), hits ->
          transform(array({places}), places -> transform(hits, (hit, i) -> struct(
            get(places, 2 * i) as start, {kind} as kind, get(places, 2 * i + 1) as end, hit)))[0])[0])[0],
        s -> {keep}) else array() end""")


def _merged(spans: str) -> str:
    """Sorted spans joined where they overlap, as ``(start, end)``."""
    ends = _running("transform(spans, s -> s.end)", "greatest({}, {})".format)
    return f"""transform(array({spans}), spans -> transform(array({ends}), ends -> zip_with(
        filter(spans, (s, i) -> i = 0 or s.start >= get(ends, i - 1)),
        filter(ends, (e, i) -> i = size(ends) - 1 or get(spans, i + 1).start >= e),
        (s, e) -> struct(s.start as start, e as end)))[0])[0]"""


def _up_to(spans: str, place: str, at: str) -> str:
    """How many of the merged spans have their ``place`` (start or end) at ``at`` or before, by halving."""
    return f"""aggregate(sequence(0, int(log2(size({spans}) + 1))), struct(0 as low, size({spans}) as high), (s, _) ->
        if(get({spans}, shiftright(s.low + s.high, 1)).{place} <= {at},
           struct(shiftright(s.low + s.high, 1) + 1 as low, s.high as high),
           struct(s.low as low, shiftright(s.low + s.high, 1) as high)), s -> s.low)"""


def _surprise(token: str) -> str:
    """``log10`` of how much likelier ``token`` is as a random string of its encoding than as text; 0 if the tests rule that out."""
    encoding = " ".join(f"when t.hit rlike '^{pattern}$' then {size}" for pattern, size in ENCODINGS)
    characters = [chr(c) for c in range(ord("+"), ord("z") + 1)]
    classes = [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in characters]
    # Within its class, a digit has one chance in ten, and each of the other characters one in five.
    chances = [LETTERS[ord(c.lower()) - ord("a")] / sum(LETTERS) if c.isalpha() else 0.1 if c.isdigit() else 0.2 for c in characters]
    listed = lambda numbers: f"array({', '.join(map(str, numbers))})"
    costs = lambda shares: listed(f"{-math.log10(share):.4f}D" for share in shares)
    total = lambda numbers: f"aggregate({numbers}, 0D, (a, x) -> a + x)"
    squares = "aggregate(array_distinct(t.codes), 0D, (a, c) -> a + pow(size(filter(t.codes, x -> x = c)), 2))"
    text = lambda follows: total(f"""transform(t.codes, (c, i) -> get({costs(chances)}, c) + if(i = 0, {math.log10(4)}D,
        get({costs(x for row in follows for x in row)}, 4 * get({listed(classes)}, get(t.codes, i - 1)) + get({listed(classes)}, c))))""")
    # Text may also be written in capitals, which then follow each other as small letters do.
    capitals = [[FOLLOWS[i][j] for j in (1, 0, 2, 3)] for i in (1, 0, 2, 3)]
    products = total("transform(t.codes, (c, i) -> if(i = 0, 0D, (c - v.mean) * (get(t.codes, i - 1) - v.mean)))")
    spread = total("transform(t.codes, c -> pow(c - v.mean, 2))")
    high = total("transform(t.codes, c -> double(c > v.mean))")
    runs = "aggregate(transform(t.codes, (c, i) -> int(i = 0 or (c > v.mean) <> (get(t.codes, i - 1) > v.mean))), 0, (a, x) -> a + x)"
    # Chi-squared against the uniform distribution, as a normal deviate by its cube root (Wilson and Hilferty).
    part = "(2 / (9D * (t.k - 1)))"
    uniform = f"(cbrt(greatest(0D, t.k * w.squares / t.n - t.n) / (t.k - 1)) - 1 + {part}) / sqrt({part})"
    # Runs above and below the mean (Wald and Wolfowitz).
    expected = "(2 * w.high * (t.n - w.high) / t.n)"
    ordered = f"(w.runs - 1 - {expected}) / sqrt({expected} * ({expected} - 1) / (t.n - 1))"
    serial = "(w.products / w.spread + 1D / t.n) * sqrt(t.n)"
    deviation = f"pow({uniform}, 2) + pow({ordered}, 2) + pow({serial}, 2)"
    # The encoding was chosen by the token itself, which can raise the ratio by their number.
    ratio = f"w.text - t.n * log10(t.k) - {math.log10(len(ENCODINGS))}D"
    return f"""transform(transform(transform(transform(array(struct(regexp_replace({token}, '={{1,6}}$', '') as hit)),
        t -> struct(transform(split(t.hit, ''), c -> ascii(c) - {ord("+")}) as codes, length(t.hit) as n, case {encoding} end as k)),
        t -> struct(t, struct({total("t.codes")} / t.n as mean) as v)),
        u -> transform(array(u.t), t -> transform(array(u.v), v -> struct(t, struct({squares} as squares, least({text(FOLLOWS)}, {text(capitals)}) as text,
          {products} as products, {spread} as spread, {high} as high, {runs} as runs) as w))[0])[0]),
        u -> transform(array(u.t), t -> transform(array(u.w), w -> case when least(w.high, t.n - w.high) < 2 then 0D
          when {deviation} > {DEVIATION} then 0D else greatest(0D, least({LARGEST}D, {ratio})) end)[0])[0])[0]"""


def scanned(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Input rows as struct ``row`` with ``text``, the spans of known forms in ``base`` and candidates in ``tokens``.

    A candidate has its ``surprise`` and ``size`` (its length's class); those
    that meet a span of a known form are left out.
    """
    found = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    value = f"length(regexp_extract(s.hit, r'{ASSIGN}', 2)) >= {ASSIGN_VALUE}"
    found = found.withColumn("base", F.array_sort(F.concat(
        _found("text", ASSIGN, 0, value), _found("text", ACCESS, 1), _found("text", HEX, 2))))
    found = found.withColumn("tokens", _found("text", TOKEN, 3))
    free = f"""transform(array({_merged('base')}), known -> filter(tokens, t ->
        coalesce(get(known, {_up_to('known', 'end', 't.start')}).start >= t.end, true)))[0]"""
    return found.withColumn("tokens", F.expr(f"""
        transform(if(size(base) = 0 or size(tokens) = 0, tokens, {free}),
                  t -> struct(t.start as start, t.kind as kind, t.end as end, t.hit as hit,
                              {_surprise('t.hit')} as surprise, least(7, int(log2(length(t.hit)))) as size))"""))


def thresholds(found: DataFrame) -> dict[int, float]:
    """Least ``surprise`` of a finding by length class, after Benjamini and Hochberg.

    Tokens are counted by class and rounded-down surprise, so a few hundred
    rows decide for a corpus of any size.
    """
    bins = (found.select(F.explode("tokens").alias("t"))
            .groupBy(F.col("t.size").alias("size"), F.floor(F.col("t.surprise") * STEPS).alias("bin")).count())
    above = Window.partitionBy("size").orderBy(F.desc("bin"))
    everything = Window.partitionBy("size")
    passed = (bins.withColumn("rank", F.sum("count").over(above)).withColumn("all", F.sum("count").over(everything))
              .where(F.pow(F.lit(10.0), -F.col("bin") / STEPS) <= F.col("rank") / F.col("all") * FALSE_SHARE))
    return {r["size"]: r["bin"] / STEPS for r in passed.groupBy("size").agg(F.min("bin").alias("bin")).collect()}


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find secrets: struct ``row`` with the input row, ``text``, ``base`` and ``spans``.

    ``base`` holds the spans of known forms, ``spans`` these and the tokens
    that look random, both as ``(start, kind, end)`` in order, in code points,
    ends exclusive; ``kind`` counts through ``KINDS``.  A null text is empty
    and has none.  Repeated rows are scanned alike; an empty table gives an
    empty result; columns of any name are safe inside ``row``.
    """
    found = scanned(docs, text_col)
    least = thresholds(found)
    chosen = " or ".join(f"(t.size = {size} and t.surprise >= {cut}D)" for size, cut in sorted(least.items())) or "false"
    plain = "x -> struct(x.start as start, x.kind as kind, x.end as end)"
    return found.select(
        "row", "text", F.expr(f"transform(base, {plain})").alias("base"),
        F.expr(f"array_sort(concat(transform(base, {plain}), transform(filter(tokens, t -> {chosen}), {plain})))").alias("spans"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def redacted(mark: str = "[SECRET]") -> Column:
    """The scanned text with every span, or run of overlapping spans, replaced by ``mark``.

    The text is cut into pieces first, because finding a place in a string
    takes as long as the string is.
    """
    after = f"greatest(0, coalesce(get(here, i - 1).end, 0) - k * {PIECE})"
    last = f"greatest(0, coalesce(get(here, size(here) - 1).end, 0) - k * {PIECE})"
    return F.when(F.size("spans") == 0, F.col("text")).otherwise(F.expr(f"""
        transform(array({_merged('spans')}), known -> array_join(transform(
          regexp_extract_all(text, '(?s).{{1,{PIECE}}}', 0), (piece, k) -> transform(array(
            slice(known, 1 + {_up_to('known', 'end', f'k * {PIECE}')},
                  {_up_to('known', 'start', f'(k + 1) * {PIECE} - 1')} - {_up_to('known', 'end', f'k * {PIECE}')})),
            here -> concat(array_join(transform(here, (s, i) -> concat(
                substring(piece, {after} + 1, greatest(0, s.start - k * {PIECE} - {after})), if(s.start >= k * {PIECE}, '{mark}', ''))), ''),
              substring(piece, {last} + 1)))[0]), ''))[0]"""))
