"""Personal data in texts: known formats, and names and numbers judged by weak supervision.

E-mail and IP addresses, payment cards and international phone numbers are found by pattern.
Names and other numbers have no format that settles the matter. Three labelers vote on each: a
pattern of usual shapes, a gazetteer, and the words before. Nobody labels anything by hand:
expectation-maximisation over how often each combination of votes occurs estimates how reliable
the labelers are, and the resulting chances train the classifier that decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.spans import SPANS, SpanKind, clear_of, count_of, listed, masked, merged, with_spans
from fleetscope.llm.storage import stored

# A run of local-part characters is tried once from its start, or from where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


KNOWN = [
    SpanKind("email", EMAIL, hints=["@"]),
    SpanKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
    SpanKind("card", r"[0-9](?:[\x20-]?+[0-9])++",
             lambda m: F.char_length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m))),
    SpanKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.char_length(_digits(m)).between(10, 15), ["+"]),
]
OPEN = [
    SpanKind("name", r"(?<!\p{L})(?!(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame)\x20)\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,2}+(?!\p{L})"),
    SpanKind("number", r"(?<![0-9])[0-9][0-9\x20()./-]{5,30}[0-9](?![0-9])", lambda m: F.char_length(_digits(m)) >= 7),
]
KINDS = [k.name for k in KNOWN + OPEN]

# Given names that are common across Western Europe and North America.
GIVEN_NAMES = ["Anna", "Anne", "Antonio", "Carlos", "Carmen", "Charles", "Christine", "Claire", "Daniel", "David", "Elena",
               "Elizabeth", "Emma", "Hans", "Isabel", "James", "Jean", "Jennifer", "Jessica", "John", "Jose", "Juan", "Julia",
               "Karl", "Klaus", "Laura", "Linda", "Louis", "Lucia", "Manuel", "Maria", "Marie", "Mark", "Martin", "Mary",
               "Michael", "Nicolas", "Patricia", "Paul", "Peter", "Philippe", "Pierre", "Robert", "Sabine", "Sarah", "Sophie",
               "Susan", "Thomas", "Ursula", "William"]
NAME_CUE = r"(?i)(?:\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|se[nñ]ora?)\.?|\b(?:name|contact|author|patient|signed)(?:\x20is)?\x20?:?)\x20$"
THING_NAME_CUE = r"(?i)\b(?:the|in|at|near|of|from|der|die|das|im|am|la|le|les|el|los|las|du|des)\x20$"
# Endings of family names, and words of places, bodies and dates, in the languages above.
FAMILY_NAME = r"\x20\p{Lu}\p{Ll}*(?:son|sen|ez|mann|man|stein|berg|sk[iy]|ov|ova|ev|eva|ini|elli|etti|escu|i[cć]|yan|oglu|enko|ton|smith)$"
THING_NAME = (r"\b(?:Street|Road|Avenue|Bridge|River|Lake|Mount|Park|University|College|School|Hospital|Company|Bank|Council|City|County|North|South|"
              r"East|West|New|Old|Great|Saint|The|Platz|Rue|Calle|Plaza|January|March|April|August|Monday|Friday|Sunday)\b")
NUMBER_CUE = r"(?i)\b(?:tel|phone|call|mobile|cell|fax|ssn|passport|account|iban|licen[cs]e|born|dob|id)\b[^\p{L}]{0,4}$"
THING_CUE = r"(?i)(?:[$€£#]|\b(?:page|pages|version|isbn|issn|chapter|section|order|part|usd|eur)\b[^\p{L}]{0,4})$"
PERSONAL_SHAPE = r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})$"
OTHER_SHAPE = r"^(?:[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}|[0-9]+\.[0-9]+|[0-9]{4}[ -]+[0-9]{4})$"
VOTES = (-1, 0, 1)
LABELERS = ("shape", "gazetteer", "context")


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def voted(text: Column, spans: Column, given_names: Collection[str] = GIVEN_NAMES) -> Column:
    """``struct(span, kind, shape, gazetteer, context, size, joint)`` per span: its votes (1, -1 or 0) and two features."""
    near = F.transform(spans, lambda s: F.struct(
        s.alias("span"), (s["kind"] == "name").alias("name"), s["text"].alias("text"),
        F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))).alias("before")))
    return F.transform(near, lambda x: F.struct(
        x["span"], x["span"]["kind"].alias("kind"),
        F.when(x["name"], _vote(x["text"].rlike(FAMILY_NAME), x["text"].rlike(THING_NAME))).otherwise(_vote(x["text"].rlike(PERSONAL_SHAPE), x["text"].rlike(OTHER_SHAPE))).alias("shape"),
        # No list has all names, so an unknown one says nothing.
        F.when(x["name"], _vote(F.substring_index(x["text"], " ", 1).isin(list(given_names)), F.lit(False)))
        .otherwise(_vote(F.lit(False), x["before"].rlike(THING_CUE))).alias("gazetteer"),
        F.when(x["name"], _vote(x["before"].rlike(NAME_CUE), x["before"].rlike(THING_NAME_CUE)))
        .otherwise(_vote(x["before"].rlike(NUMBER_CUE), x["before"].rlike(r"\p{L}[,.;]?\x20$"))).alias("context"),
        F.least(F.char_length(x["text"]) / 4, F.lit(6)).cast("int").alias("size"),
        F.regexp_extract(x["text"], r"^[\p{L}0-9]+([^\p{L}0-9]?)", 1).alias("joint")))


def vote_chances(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Chance that a span is personal for each ``(kind, shape, gazetteer, context)``, from how often each occurs.

    Expectation-maximisation for two classes in which labelers err independently. It starts from
    labelers that are right four times in five, which also count as a few votes seen before.
    """
    classes = (0, 1)
    right = {(k, n, v, c): 0.6 if v == 0 else 0.32 if (v == 1) == (c == 1) else 0.08
             for k in {key[0] for key in counts} for n in range(len(LABELERS)) for v in VOTES for c in classes}
    belief, share = dict(right), {k: 0.1 for k in {key[0] for key in counts}}
    chance: dict[tuple, float] = {}
    for _ in range(rounds):
        for key in counts:
            weight = [(share[key[0]] if c else 1 - share[key[0]]) * math.prod(
                belief[key[0], n, v, c] for n, v in enumerate(key[1:])) for c in classes]
            chance[key] = weight[1] / sum(weight)
        seen: dict[tuple, float] = defaultdict(float)
        for key, count in counts.items():
            for c in classes:
                part = count * (chance[key] if c else 1 - chance[key])
                seen[key[0], c] += part
                for n, v in enumerate(key[1:]):
                    seen[key[0], n, v, c] += part
        belief = {x: (seen[x] + 10 * p) / (seen[x[0], x[3]] + 10) for x, p in right.items()}
        share = {k: (seen[k, 1] + 1) / (seen[k, 0] + seen[k, 1] + 10) for k in share}
    return chance


def classifier(rows: list, chance: dict[tuple, float]) -> tuple[dict[str, float], dict[str, float]]:
    """Evidence (log odds) of each kind and of each feature value, trained on the chances from the votes.

    ``rows`` hold the votes and features with their ``count``; at most a few thousand combinations exist.
    """
    seen: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        p = chance[(r["kind"], *[r[n] for n in LABELERS])]
        for name in [r["kind"], *_features(r)]:
            seen[name][0] += r["count"] * (1 - p)
            seen[name][1] += r["count"] * p
    prior = {r["kind"]: math.log((seen[r["kind"]][1] + 0.5) / (seen[r["kind"]][0] + 0.5)) for r in rows}
    return prior, {name: math.log((b + 0.5) / (a + 0.5)) - prior[name.split("|")[0]] for name, (a, b) in seen.items() if "|" in name}


FEATURES = [*LABELERS, "size", "joint"]


def _features(row: dict) -> list[str]:
    return [f"{row['kind']}|{name}|{row[name]}" for name in FEATURES]


def _evidence(x: Column, prior: dict[str, float], weights: dict[str, float]) -> Column:
    known = F.create_map(*[F.lit(v) for pair in sorted({**prior, **weights}.items()) for v in pair])
    total = known[x["kind"]]
    for name in FEATURES:
        total = total + F.coalesce(known[F.concat_ws("|", x["kind"], F.lit(name), x[name].cast("string"))], F.lit(0.0))
    return total


def scan(docs: DataFrame, text: str = "text", given_names: Collection[str] = GIVEN_NAMES) -> DataFrame:
    """Add ``_known_spans``, the spans of known formats, and ``_open_votes`` on the others (see `voted`)."""
    open_spans = with_spans(with_spans(docs, text, KNOWN, "_known_spans"), text, OPEN, "_open")
    votes = voted(F.col(text), clear_of(F.col("_open"), F.col("_known_spans")), given_names)
    return open_spans.withColumn("_open_votes", F.when(F.size("_open") > 0, votes)).drop("_open")


def decide(scanned: DataFrame, least_chance: float = 0.9, into: str = "personal") -> DataFrame:
    """Replace ``_known_spans`` and ``_open_votes`` by ``into``: the known spans and those that the trained classifier accepts."""
    kept = [c for c in scanned.columns if c not in ("_known_spans", "_open_votes")]
    # Votes and features have few values each, so this summary stays small however many spans there are.
    summary = scanned.where(F.size("_open_votes") > 0).select(F.inline("_open_votes")).groupBy("kind", *FEATURES).count()
    rows = [r.asDict() for r in summary.collect()]
    personal = F.array().cast(SPANS)
    if rows:
        counts: dict[tuple, int] = defaultdict(int)
        for r in rows:
            counts[(r["kind"], *[r[n] for n in LABELERS])] += r["count"]
        prior, weights = classifier(rows, vote_chances(counts))
        certain = F.filter("_open_votes", lambda x: _evidence(x, prior, weights) >= math.log(least_chance / (1 - least_chance)))
        personal = F.when(F.size("_open_votes") > 0, F.transform(certain, lambda x: x["span"])).otherwise(personal)
    return scanned.select(*kept, merged(F.col("_known_spans"), personal, KINDS).alias(into))


def find_personal_data(docs: DataFrame, text: str = "text", least_chance: float = 0.9, into: str = "personal",
                       given_names: Collection[str] = GIVEN_NAMES) -> DataFrame:
    """Add ``into``, the spans of personal data in each text, in order of start, then kind.

    Kinds are ``email``, ``ip``, ``card``, ``phone``, and the judged ``name`` and ``number``, which
    never overlap the first four and need ``least_chance`` to count. ``given_names`` is the gazetteer; a longer one
    finds more names, as long as it suits a literal in a query (some 100,000). Null and empty texts have no
    spans; repeated rows are judged alike; an existing column ``into`` is replaced.
    """
    return decide(scan(docs.drop(into), text, given_names), least_chance, into)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    The scan is stored, as both the training of the classifier and the masking read it.
    """
    found = decide(stored(scan(docs, text)), into="_personal_spans")
    return found.withColumn(text, masked(F.col(text), F.col("_personal_spans"))).select(*docs.columns)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known formats and where each span lies."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = decide(stored(scan(docs).drop("text")))
    known = F.filter("personal", lambda s: s["kind"].isin([k.name for k in KNOWN]))
    return found.select("doc_id", *[count_of(F.col("personal"), k.name).alias(f"n_{k.name}") for k in KNOWN],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
