"""Secrets in texts: known forms, and strings that pass for random.

Known forms are found by pattern.  Beyond them, each long string whose
characters fit an encoding (hex, base32, base36 or base64) is put to two questions:

* Could ordinary text look like this?  Joined words, names in code and link
  paths prefer common letters, alternate between vowels and consonants, and
  change between capitals, small letters and digits seldom.  The further a
  string is from all that, the smaller its p-value.
* Is it random within its encoding?  A battery of tests sees to that:
  chi-squared for an even use of the alphabet, runs above and below its middle,
  and serial correlation.  Repeated patterns fail it and are never reported.

As many strings are tested, those reported follow the Benjamini-Hochberg rule,
which bounds the share of ordinary strings among them.  It is applied within
each class of length: tests on long strings see more, and short ones must not
blur their rate.  The number of strings per p-value step and length class is all
that is gathered; the cut that follows from it is applied to each row on the spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import read_table
from shoplens.llm.site_lines import let

#: Known forms in the order of their kinds: pattern, and the fewest characters of the group that counts.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = [("assign", ASSIGN, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
#: A cheap pattern that every text with a match that counts has, too.
HINTS = {"assign": r"""(?i)(?:passw(?:or)?d|secret|token|api_?key)["']?\x20*[:=]""", "access": "AKIA[A-Z0-9]{12}",
         "hex": "[0-9a-f]{32}", "random": "[A-Za-z0-9+/_=-]{20}"}
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Encodings, strictest first: what a string must and may hold, and the alphabet in order.
ENCODINGS = [
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+=*$",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
LENGTH_CLASSES = [32, 48, 64, 128]  # upper bounds; longer strings are a class too
BINS = 8                            # of the alphabet, for the chi-squared test
STEPS = 20                          # p-value steps per power of ten
PATTERNED = 0.001                   # strings whose battery gives less are not random
FALSE_ALARMS = 0.01                 # the share of ordinary strings among those reported
SPAN = "array<struct<start:int,end:int,kind:int>>"


def _matches(text: Column, kind: int, pattern: str, group: int, least: int, hint: str) -> Column:
    """Spans of the leftmost matches of ``pattern`` one after the other, where ``group`` has ``least`` characters."""
    def spans(between: Column) -> Column:
        found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

        def step(state: Column, match: Column) -> Column:
            start = state["at"] + F.length(between[state["n"]])
            end = start + F.length(match["all"])
            span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
            return F.struct(end.alias("at"), (state["n"] + 1).alias("n"), F.when(
                F.length(match["part"]) >= least, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.array().cast(SPAN).alias("out"))
        return F.aggregate(found, start, step, lambda state: state["out"])

    return F.when(text.rlike(hint), let(F.split(text, pattern, -1), spans)).otherwise(F.array().cast(SPAN))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic fit that is good to 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """p-value of the battery for one string: small if it isn't random; NULL if it fits no encoding.

    The smallest of the three p-values, times three.
    """
    alphabet = F.coalesce(*[F.when(token.rlike(fits), F.lit(letters)) for fits, letters in ENCODINGS])
    plain = F.translate(F.rtrim(F.translate(token, "=", " ")), "-_", "+/")

    def battery(values: Column) -> Column:
        n = F.size(values).cast("double")
        total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, b: a + b)
        # Chi-squared over equal parts of the alphabet, made normal by the cube root.
        counts = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.size(F.filter(
            values, lambda v: F.floor(v * BINS) == b)).cast("double"))
        chi = total(F.transform(counts, lambda c: (c - n / BINS) * (c - n / BINS))) * BINS / n
        free = BINS - 1
        even = _tail((F.cbrt(chi / free) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)
        # Runs of values in the lower and upper half of the alphabet.
        high = F.size(F.filter(values, lambda v: v >= 0.5)).cast("double")
        changes = F.size(F.filter(values, lambda v, i: (i > 0) & ((v >= 0.5) != (F.get(values, i - 1) >= 0.5)))).cast("double")
        mean = 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
        runs = F.when(mean <= 1, F.lit(0.0)).otherwise(2 * _tail(F.abs(changes - mean) / spread))
        # Correlation of neighbours.
        centre = total(values) / n
        square = total(F.transform(values, lambda v: (v - centre) * (v - centre)))
        product = total(F.transform(values, lambda v, i: (v - centre) * (F.coalesce(F.get(values, i - 1), centre) - centre)))
        serial = F.when(square <= 0, F.lit(0.0)).otherwise(2 * _tail(F.abs(product / square) * F.sqrt(n)))
        return F.least(F.lit(1.0), 3 * F.least(even, runs, serial))

    def places(letters: Column) -> Column:
        size = F.length(letters).cast("double")
        return let(F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: (F.instr(letters, c) - 0.5) / size), battery)

    return F.when(alphabet.isNotNull(), let(alphabet, places))


def ordinariness(token: Column) -> Column:
    """Upper bound for how often ordinary text of the same length looks as random as ``token`` does.

    Three measures, each in standard deviations from what joined words have.  In
    English, German, French and Spanish words about 0.62 of letters are among the
    eight commonest (0.31 in random strings), and 0.6 of neighbours are a vowel and
    a consonant (0.31).  Kinds of characters change at up to 0.4 of places in paths and names
    with capitals (0.62), and 0.12 in strings of one case (0.3 to 0.47).
    """
    def measure(letters: Column) -> Column:
        m, n = F.length(letters).cast("double"), F.length(token).cast("double")
        common = m - F.length(F.translate(letters, "eaionrst", ""))
        turns = F.regexp_count(letters, F.lit("[aeiou]+|[^aeiou]+")) - 1
        kinds = F.regexp_count(token, F.lit("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        usual = F.when(token.rlike("[A-Z]") & token.rlike("[a-z]"), 0.4).otherwise(0.12)
        distances = [(0.62 * m - common) / (0.45 * F.sqrt(m)), (0.6 * (m - 1) - turns) / (0.47 * F.sqrt(m)),
                     (kinds - usual * (n - 1)) / (0.3 * F.sqrt(n))]
        # No measure decides alone.  The first two go together a little, so their sum spreads wider than three would.
        return _tail(sum(F.least(d, F.lit(5.0)) for d in distances) / 3.6 ** 0.5)

    return let(F.regexp_replace(F.lower(token), "[^a-z]", ""), measure)


def chance_ordinary(token: Column) -> Column:
    """p-value of one string: small if it is random and ordinary text isn't like it; NULL if it fits no encoding."""
    fits = F.lit(False)
    for pattern, _ in ENCODINGS:
        fits = fits | token.rlike(pattern)
    # The battery is the costlier part, and few strings need it.
    return F.when(fits, let(ordinariness(token), lambda p: F.when(p > FALSE_ALARMS, p).when(randomness(token) < PATTERNED, 1.0).otherwise(p)))


def _length_class(length: Column) -> Column:
    return sum((length > bound).cast("int") for bound in LENGTH_CLASSES)


def _step(p: Column) -> Column:
    """The p-value as a whole number of steps below 1, rounded down to the larger p; NULL for NULL."""
    return F.when(p.isNotNull(), F.floor(-F.log10(F.greatest(p, F.lit(1e-15))) * STEPS).cast("int"))


def _judged(text: Column, known: Column) -> Column:
    """Candidate strings of a text outside its known secrets: start, end, length class and p-value step."""
    def judge(spans: Column) -> Column:
        free = F.filter(_matches(text, len(KNOWN), CANDIDATE, 0, 20, HINTS["random"]), lambda c: ~F.exists(
            spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
        scored = F.transform(free, lambda c: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"),
            _length_class(c["end"] - c["start"]).alias("class"),
            _step(let(F.substr(text, c["start"] + 1, c["end"] - c["start"]), chance_ordinary)).alias("step")))
        return F.filter(scored, lambda c: c["step"].isNotNull())
    return let(known, judge)


def report_steps(docs: DataFrame, rate: float = FALSE_ALARMS) -> dict[int, int]:
    """For each length class with any, the p-value step from which on strings of ``docs`` are reported."""
    text = F.coalesce(F.col("text"), F.lit(""))
    steps = (docs.filter(text.rlike(HINTS["random"])).select(F.explode(_judged(text, _known(text))).alias("c"))
             .groupBy("c.class", "c.step").count())
    # At most (classes x steps) rows from here on.
    by_class = Window.partitionBy("class")
    ranked = steps.withColumns({"total": F.sum("count").over(by_class),
                                "rank": F.sum("count").over(by_class.orderBy(F.desc("step")))})
    met = F.pow(F.lit(10.0), -F.col("step") / STEPS) <= rate * F.col("rank") / F.col("total")
    return {r["class"]: r["cut"] for r in ranked.filter(met).groupBy("class").agg(F.min("step").alias("cut")).collect()}


def _known(text: Column) -> Column:
    return F.concat(*[_matches(text, k, pattern, group, least, HINTS[kind])
                      for k, (kind, pattern, group, least) in enumerate(KNOWN)])


def find_secrets(docs: DataFrame, rate: float = FALSE_ALARMS) -> DataFrame:
    """``docs`` with the column secrets: array of (start, end, kind), by start, then kind.

    Positions count characters, ``end`` is exclusive.  Kinds: 0 a password or
    key with its name, 1 an access key, 2 a hex digest, 3 a random string.
    Kinds 0 to 2 may overlap each other; a random string overlaps none of them.
    About ``rate`` of the random strings may be ordinary text.
    NULL and empty texts have none.  Other columns stay.
    """
    cuts = report_steps(docs, rate)
    text = F.coalesce(F.col("text"), F.lit(""))

    def random_strings(known: Column) -> Column:
        def passes(c: Column) -> Column:
            reported = F.lit(False)
            for size, step in cuts.items():
                reported = reported | ((c["class"] == size) & (c["step"] >= step))
            return reported

        found = F.transform(F.filter(_judged(text, known), passes), lambda c: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind")))
        return F.array_sort(F.concat(known, found), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                            .otherwise(a["kind"] - b["kind"]))

    return docs.withColumn("secrets", let(_known(text), random_strings))


def redact(docs: DataFrame, mask: str = "[SECRET]", rate: float = FALSE_ALARMS) -> DataFrame:
    """``docs`` with each secret in text replaced by ``mask``; overlapping ones share a mask.  Columns stay as they are."""
    def masked(spans: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            gap = F.substr(F.col("text"), state["at"] + 1, span["start"] - state["at"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
                span["start"] >= state["at"], F.concat(state["out"], F.array(gap))).otherwise(state["out"]).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(spans, start, step, lambda state: F.array_join(F.concat(
            state["out"], F.array(F.substr(F.col("text"), state["at"] + 1, F.length("text")))), mask))

    found = find_secrets(docs.withColumn("_older", F.col("secrets")) if "secrets" in docs.columns else docs, rate)
    clean = found.withColumn("text", F.when(F.size("secrets") > 0, let(F.col("secrets"), masked)).otherwise(F.col("text")))
    return clean.withColumn("secrets", F.col("_older")).drop("_older") if "secrets" in docs.columns else clean.drop("secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all ``documents``: counts by kind, a digest of the known spans, and all spans as text."""
    names = F.array(*[F.lit(kind) for kind, *_ in KNOWN], F.lit("random"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] < len(KNOWN))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, (kind, *_) in enumerate(KNOWN)],
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        count(len(KNOWN)).alias("n_random"))
