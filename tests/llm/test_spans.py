"""Secrets and personal data against a plain search in Python. All credentials and people here are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from fleetscope.llm import personal_data, secrets
from fleetscope.llm.spans import listed

DOCS = "doc_id bigint, text string, known string"


def texts(spark, *values):
    """Rows with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, v, "extra") for i, v in enumerate(values)], DOCS)


def spans(df, column):
    return {r[0]: r[1] for r in df.select("doc_id", listed(F.col(column))).collect()}


def is_card(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return 14 <= len(digits) <= 19 and total % 10 == 0


def test_known_personal_data_stands_where_a_plain_search_finds_it(spark):
    pieces = ["a.b@mail.example.com@x.org", "é 10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111", "4111111111111112",
              "+1 (212) 555-0100", "+12", "word", "naïve 𝄞", "_@-.-"]
    rng = random.Random(3)
    values = [" ".join(rng.choices(pieces, k=rng.randrange(8))) for _ in range(80)]
    found = spans(personal_data.find_personal_data(texts(spark, *values)), "personal")
    for i, value in enumerate(values):
        mails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", value)]
        assert [s for s in found[i].split(",") if s.startswith("email")] == mails
        ips = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", value) if all(int(x) < 256 for x in m[0].split("."))]
        assert [s for s in found[i].split(",") if s.startswith("ip")] == ips
        cards = [f"card:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]([ -]?[0-9])+", value) if is_card(re.sub("[ -]", "", m[0]))]
        assert [s for s in found[i].split(",") if s.startswith("card")] == cards


def test_null_empty_and_long_texts(spark):
    long = "z" * 300_000
    for find, column in ((personal_data.find_personal_data, "personal"), (secrets.find_secrets, "secrets")):
        assert spans(find(texts(spark, None, "", long)), column) == {0: "", 1: "", 2: ""}
        assert find(texts(spark, "x").limit(0)).count() == 0


def test_labelers_agree_on_names_after_a_title(spark):
    values = ["Then came Mr Thomas Miller home."] * 60 + ["we saw Old Bridge there"] * 60
    found = spans(personal_data.find_personal_data(texts(spark, *values)), "personal")
    assert found[0] == "name:13:26" and found[60] == ""


def test_masking_keeps_the_rest_of_the_text(spark):
    df = texts(spark, "é write to a@b.cc, now", "none", None)
    assert [r.text for r in personal_data.mask_personal_data(df).orderBy("doc_id").collect()] == ["é write to <email>, now", "none", None]


def test_a_refused_assignment_is_not_searched_again(spark):
    found = spans(secrets.find_secrets(texts(spark, "secret=token:abcdefg", 'Token = "abcdef"', "AKIA" + "A1" * 8)), "secrets")
    assert found == {0: "", 1: "assign:0:15", 2: "access:0:20"}


def test_random_strings_are_told_from_regular_ones(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=60)) for _ in range(40)]
    regular = [f"{letters}{i}" for i in range(20)] + [f"the-name-of-the-report-for-the-year-{2000 + i}-and-the-team" for i in range(20)]
    found = spans(secrets.find_secrets(texts(spark, *keys, *regular)), "secrets")
    assert sum(found[i] == "random:0:60" for i in range(40)) >= 36
    assert all(found[i] == "" for i in range(40, 80))


def test_short_keys_are_found_among_many_ordinary_strings(spark):
    rng = random.Random(13)
    words = "the name of report year team user image file list order view small large page index home news data with from this that".split()
    ordinary = ["-_/"[i % 3].join([*rng.choices(words, k=6), str(rng.randrange(1990, 2030))]) for i in range(3000)]
    lower, mixed = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=size - 2)) + "x7" for letters in (lower, mixed) for size in range(20, 32) for _ in range(5)]
    patterns = ["x7k" * 8, "abcdefghijklmnopqrstuvwxyz1", "A1" * 12]
    found = spans(secrets.find_secrets(texts(spark, *keys, *ordinary, *patterns)), "secrets")
    assert sum(found[i] == f"random:0:{len(key)}" for i, key in enumerate(keys)) >= 0.95 * len(keys)
    assert sum(found[i] != "" for i in range(len(keys), len(found))) <= 0.01 * len(keys)


def test_a_text_may_hold_very_many_spans(spark):
    # Made-up addresses.
    many = texts(spark, "a@b.cc 10.0.0.1 " * 50_000)
    row = personal_data.mask_personal_data(many).select("text").first()
    assert row.text == "<email> <ip> " * 50_000


def test_names_that_no_list_has_are_found(spark):
    # Made-up people; the given names aren't in the gazetteer.
    rng = random.Random(21)
    given, family = ["Olga", "Ivan", "Milos", "Greta", "Aram", "Ines"], ["Petrova", "Smirnov", "Jovanović", "Hansen", "Sarkisyan", "Gonzalez"]
    known = ["Anna", "Peter", "Maria", "John"]
    person = lambda names: f"{rng.choice(names)} {rng.choice(family)}"
    values = [f"then {rng.choice(['Mr', 'Dr', 'Mrs'])} {person(given + known)} spoke" for _ in range(60)] + [f"and {person(known)} left" for _ in range(30)]
    values += [f"across the {rng.choice(['Old', 'New', 'Great'])} {rng.choice(['Bridge', 'River', 'Hall'])} again" for _ in range(120)]
    asked = [f"yesterday {g} {f} called" for g in given for f in family]
    found = spans(personal_data.find_personal_data(texts(spark, *asked, *values)), "personal")
    assert sum(found[i].startswith("name:10:") for i in range(len(asked))) >= 0.9 * len(asked)
    assert all(found[i] == "" for i in range(len(found) - 120, len(found)))


def test_the_battery_passes_random_strings_and_fails_regular_ones(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    random_ones = ["".join(rng.choices(letters, k=rng.choice([20, 40, 200]))) for _ in range(300)]
    uneven = ["".join(rng.choices("aaaaaaaabC1", k=80)) for _ in range(50)]
    ordered = ["".join(sorted(rng.choices(letters, k=60))) for _ in range(50)]
    waves = ["".join(rng.choice("0123456789" if n % 2 else "uvwxyzUVWXYZ") for n in range(80)) for _ in range(50)]
    table = spark.createDataFrame([(i, [ord(c) for c in s]) for i, s in enumerate(random_ones + uneven + ordered + waves)], "id int, codes array<int>")
    strings = F.array(F.struct("codes", F.lit(64.0).alias("size")))
    passed = {r.id: r.ok for r in table.select("id", secrets.random_looking(strings)[0].alias("ok")).collect()}
    assert sum(passed[i] for i in range(300)) >= 295 and not any(passed[i] for i in range(300, 450))
