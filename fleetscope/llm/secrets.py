"""Credentials in texts: known formats, and strings too random to be written language.

Known formats are found by pattern. Any other long unbroken string is put through a battery of tests for the
encoding that its symbols suggest: are they used evenly (chi-squared), do high and low ones alternate
as often as by chance (runs), and are neighbours unrelated (serial correlation)? A string that fails any isn't random.

Short ordinary strings may pass, so those left are judged once more. The null
hypothesis is that the string is ordinary: its symbols follow each other as in the words of all the
texts, or regularly, as in a listed alphabet or a repeated pattern. A string is a secret only if
every one of these is rejected. The test compares how likely the string is if ordinary with how
likely it is if all symbols have even chances. An ordinary string is x times likelier as a random
one with a chance of 1 / x at most, so this ratio is a p-value at any length, and 20 symbols suffice.
False discoveries are controlled within each class of lengths (Benjamini-Hochberg), over the
strings of all documents.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.spans import SPANS, SpanKind, clear_of, count_of, listed, merged, with_spans
from fleetscope.llm.storage import stored

ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key(?-i))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = [
    SpanKind("assign", ASSIGNED, lambda m: F.char_length(F.regexp_extract(m, ASSIGNED, 2)) >= 6, [":", "="]),
    SpanKind("access", "AKIA[A-Z0-9]{16,}", hints=["AKIA"]),
    SpanKind("hex", "[0-9a-f]{24,}"),
]
RANDOM = SpanKind("random", "[A-Za-z0-9+/_=-]{20,}+", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"))
KINDS = [*[k.name for k in KNOWN], RANDOM.name]

# Alphabets from narrow to wide: a string's encoding is the first that has all its symbols.
ENCODINGS = {"hex": ("^[0-9a-fA-F]+$", 16), "base32": ("^[A-Z2-7]+=*$", 32), "base36": ("^([0-9a-z]+|[0-9A-Z]+)$", 36),
             "base64": ("^.*$", 64)}
# What pairs are made of; any sign counts as the "-" that also stands around words.
SYMBOLS = "-" + string.ascii_lowercase + string.ascii_uppercase + string.digits
SIGNS = "+/_=-"
# Longest word to learn from: longer ones may be secrets.
WORD = 19
# Standard deviations from the mean that a random string stays within, in each test, in 999 of 1,000 cases.
USUAL = 3.3
# Chance that a regular string goes on regularly, and the longest pattern it may repeat.
REGULAR, PATTERN = 0.9, 16


def pair_chances(docs: DataFrame, text: str = "text") -> list[float]:
    """Natural logarithms of the chance of each symbol after each other one, in the order of `SYMBOLS`, from all words."""
    words = docs.select(F.explode(F.split(text, "[^A-Za-z0-9]+")).alias("word")).where(F.char_length("word").between(1, WORD)).groupBy("word").count()
    places = F.sequence(F.lit(1), F.char_length("word") + 1)
    pairs = words.select("count", F.explode(F.transform(places, lambda i: F.substring(F.concat(F.lit("-"), "word", F.lit("-")), i, 2))).alias("pair"))
    seen = {r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect()}
    kinds = ["-", string.ascii_lowercase, string.ascii_uppercase, string.digits]
    kind = {c: k for k in kinds for c in k}
    logs = []
    for a in SYMBOLS:
        # Before anything is seen, nine in ten symbols are of the same kind as the one before; a word starts with any kind.
        before = [(0.25 if a == "-" else 0.9 if kind[a] == kind[b] else 0.1 / 3) / len(kind[b]) for b in SYMBOLS]
        counts = [seen.get(a + b, 0) for b in SYMBOLS]
        logs += [math.log((n + 10 * p) / (sum(counts) + 10)) for n, p in zip(counts, before)]
    return logs


def random_looking(strings: Column) -> Column:
    """Whether each string passes all three tests; ``strings`` have the ``codes`` of their symbols and the ``size`` of the alphabet.

    Each step below adds what the next ones use.
    """
    sized = F.transform(strings, lambda x: F.struct(x["codes"], x["size"], F.size(x["codes"]).cast("double").alias("n")))
    counted = F.transform(sized, lambda x: F.struct(
        x["n"], (x["size"] - 1).alias("free"), F.transform(x["codes"], lambda c: c - _total(x["codes"]) / x["n"]).alias("around"),
        _total(F.transform(F.array_distinct(x["codes"]), lambda c: F.pow(F.size(F.filter(x["codes"], lambda d: d == c)), F.lit(2.0)))).alias("squares")))
    paired = F.transform(counted, lambda x: F.struct(
        x["n"], x["free"], (x["squares"] * (x["free"] + 1) / x["n"] - x["n"]).alias("chi2"),
        _total(F.transform(x["around"], lambda c: c * c)).alias("spread"), _total(F.transform(x["around"], lambda c: F.when(c >= 0, 1.0).otherwise(0.0))).alias("high"),
        F.zip_with(F.slice(x["around"], F.lit(1), F.size(x["around"]) - 1), F.slice(x["around"], F.lit(2), F.size(x["around"]) - 1),
                   lambda a, b: F.struct((a * b).alias("product"), F.when((a < 0) != (b < 0), 1.0).otherwise(0.0).alias("turn"))).alias("pairs")))
    summed = F.transform(paired, lambda x: F.struct(
        x["n"], x["free"], x["chi2"], x["spread"], (2 * x["high"] * (x["n"] - x["high"])).alias("mixed"),
        _total(F.transform(x["pairs"], lambda p: p["product"])).alias("serial"), _total(F.transform(x["pairs"], lambda p: p["turn"])).alias("turns")))
    return F.transform(summed, lambda x: F.coalesce(
        # The cube root of chi-squared is nearly normal.
        (F.pow(x["chi2"] / x["free"], F.lit(1 / 3)) - 1 + 2 / (9 * x["free"]) <= USUAL * F.sqrt(2 / (9 * x["free"])))
        & (F.abs(x["turns"] - x["mixed"] / x["n"]) <= USUAL * F.sqrt(F.greatest(x["mixed"] * (x["mixed"] - x["n"]), F.lit(0.0)) / (x["n"] * x["n"] * (x["n"] - 1))))
        & (F.abs(x["serial"] / F.nullif(x["spread"], F.lit(0.0)) + 1 / x["n"]) <= USUAL / F.sqrt(x["n"])), F.lit(False)))


def tested(spans: Column, pairs: list[float]) -> Column:
    """``struct(span, class, p)`` per span, where p is the chance that an ordinary string looks as random; 1 if the battery fails."""
    logs = F.split(F.lit(",".join(map(repr, pairs))), ",").cast("array<double>")
    symbols = F.transform(spans, lambda s: F.struct(
        s.alias("span"), F.log(_alphabet(s["text"]).cast("double")).alias("even"), F.char_length(s["text"]).alias("n"),
        F.transform(F.filter(F.split(s["text"], ""), lambda c: c != ""), lambda c: F.struct(
            F.ascii(c).alias("code"), F.greatest(F.instr(F.lit(SYMBOLS), c), F.lit(1)).alias("place"))).alias("codes")))
    placed = F.transform(symbols, lambda x: F.struct(
        x["span"], x["even"], x["n"], F.transform(x["codes"], lambda c: c["code"]).alias("codes"), F.transform(x["codes"], lambda c: c["place"]).alias("places")))
    stepped = F.transform(placed, lambda x: F.struct(
        x["span"], x["even"], x["n"], x["codes"],
        F.zip_with(F.slice(x["codes"], F.lit(1), x["n"] - 1), F.slice(x["codes"], F.lit(2), x["n"] - 1), lambda a, b: b - a).alias("steps"),
        _total(F.zip_with(F.concat(F.array(F.lit(1)), F.slice(x["places"], F.lit(1), x["n"] - 1)), x["places"],
                          lambda a, b: F.get(logs, (a - 1) * len(SYMBOLS) + b - 1) - F.when(b == 1, math.log(len(SIGNS))).otherwise(0.0))).alias("words")))
    judged = F.transform(stepped, lambda x: F.struct(
        x["span"], length_class(x["n"]).alias("class"),
        # Any of the encodings may be the right one, hence their number.
        F.exp(F.least(F.lit(0.0), math.log(len(ENCODINGS)) + F.greatest(
            x["words"] + x["n"] * x["even"], _regular(x["steps"], 1, x["even"]),
            *[_regular(x["codes"], back, x["even"]) for back in range(1, PATTERN + 1)]))).alias("p")))
    passed = random_looking(F.transform(stepped, lambda x: F.struct(x["codes"], F.exp(x["even"]).alias("size"))))
    return F.zip_with(judged, passed, lambda x, ok: F.struct(x["span"], x["class"], F.when(ok, x["p"]).otherwise(1.0).alias("p")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _regular(values: Column, back: int, even: Column) -> Column:
    """How much likelier (logarithm) the values are if most equal the one ``back`` places before than if all have even chances."""
    rest = F.size(values) - back
    same = _total(F.zip_with(F.slice(values, F.lit(1), rest), F.slice(values, F.lit(back + 1), rest), lambda a, b: F.when(a == b, 1.0).otherwise(0.0)))
    return same * (math.log(REGULAR) + even) + (rest - same) * math.log(1 - REGULAR)


def _alphabet(text: Column) -> Column:
    size = F.lit(64)
    for pattern, symbols in reversed(ENCODINGS.values()):
        size = F.when(text.rlike(pattern), F.lit(symbols)).otherwise(size)
    return size


def length_class(length: Column) -> Column:
    """Strings of 20 to 31 symbols, 32 to 63, 64 to 127 and so on up to 2^16 and more."""
    return F.least(F.greatest(F.floor(F.log2(length.cast("double"))), F.lit(4)), F.lit(16)).cast("int")


def thresholds(strings: DataFrame, false_discoveries: float) -> DataFrame:
    """The largest p-value to accept per length class (``class``, ``p_max``): at most 13 rows.

    p-values are counted in steps of a twentieth of a power of ten, so nothing but the counts moves.
    """
    step = F.greatest(F.ceil(F.log10(F.greatest("p", F.lit(1e-15))) * 20), F.lit(-300)).cast("int")
    counts = strings.groupBy("class", step.alias("step")).count()
    upto = Window.partitionBy("class").orderBy("step")
    ranked = counts.select("class", F.pow(F.lit(10.0), F.col("step") / 20).alias("p"), F.sum("count").over(upto).alias("rank"),
                           F.sum("count").over(Window.partitionBy("class")).alias("all"))
    return ranked.where(F.col("p") * F.col("all") <= false_discoveries * F.col("rank")).groupBy("class").agg(F.max("p").alias("p_max"))


def find_secrets(docs: DataFrame, text: str = "text", false_discoveries: float = 0.01) -> DataFrame:
    """Add ``secrets``, the spans of credentials in each text, in order of start, then kind.

    Kinds are ``assign`` (a value given to a password, token or key), ``access`` (cloud access
    keys), ``hex`` (24 and more hexadecimal digits) and ``random`` (other strings that pass the
    test; those that overlap a known format are left out). Null and empty texts have none;
    repeated rows are judged alike; an existing column ``secrets`` is replaced.
    """
    return decide(scan(docs.drop("secrets"), text), false_discoveries)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_known_spans``, the spans of known formats, and ``_tested_spans``, the other long strings with their p-values."""
    both = with_spans(with_spans(docs, text, KNOWN, "_known_spans"), text, [RANDOM], "_long")
    return both.withColumn("_tested_spans", F.when(F.size("_long") > 0, tested(clear_of(F.col("_long"), F.col("_known_spans")), pair_chances(docs, text)))).drop("_long")


def decide(scanned: DataFrame, false_discoveries: float = 0.01) -> DataFrame:
    """Replace ``_known_spans`` and ``_tested_spans`` by ``secrets``: the known spans and the strings that are random enough."""
    strings = scanned.where(F.size("_tested_spans") > 0).select(F.inline("_tested_spans"))
    # One value per length class: at most 13.
    p_max = {r["class"]: r["p_max"] for r in thresholds(strings, false_discoveries).collect()}
    random = F.array().cast(SPANS)
    if p_max:
        limits = F.create_map(*[F.lit(x) for pair in sorted(p_max.items()) for x in pair])
        secret = F.filter("_tested_spans", lambda x: x["p"] <= F.coalesce(limits[x["class"]], F.lit(-1.0)))
        random = F.when(F.size("_tested_spans") > 0, F.transform(secret, lambda x: x["span"])).otherwise(random)
    kept = [c for c in scanned.columns if c not in ("_known_spans", "_tested_spans")]
    return scanned.select(*kept, merged(F.col("_known_spans"), random, KINDS).alias("secrets"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known formats and where each span lies."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = decide(stored(scan(docs).drop("text")))
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM.name)
    return found.select("doc_id", *[count_of(F.col("secrets"), k.name).alias(f"n_{k.name}") for k in KNOWN],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
