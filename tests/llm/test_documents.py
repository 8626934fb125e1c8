"""Operators on whole documents, against brute-force versions on small built corpora."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import decontamination, language_id, mixing, near_duplicates, pitman_yor, token_counts

DOCS = "doc_id bigint, text string, source string, lang string"


def corpus(spark, texts, source="s", lang=None):
    return spark.createDataFrame([(i, t, source, lang) for i, t in enumerate(texts)], DOCS)


def groups(texts, width, threshold):
    """Connected groups of texts by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= threshold * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    return low


@pytest.mark.parametrize("bucket, cluster", [(20_000, 4_000_000), (8, 900)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, bucket, cluster):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(near_duplicates, "CLUSTER_SHINGLES", cluster)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "ONE", "one two"]
    for copies in (1, 2, 30):
        base = rng.choices(words, k=60)
        for _ in range(copies):
            changed = list(base)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(60)] = rng.choice(words)
            texts.append(" ".join(changed))
    found = near_duplicates.near_duplicates(corpus(spark, texts + texts[-3:]), width=3, threshold=0.85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == groups(texts + texts[-3:], 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_of_each_stays_whatever_the_ids(spark):
    rng = random.Random(3)
    text = lambda: " ".join(rng.choices([f"w{i}" for i in range(300)], k=80))
    a, b, c, d = (text() for _ in range(4))
    rows = [(5, a), (9, a + " more"), (1, b), (1, b), (None, b), (None, c), (None, c), (2, c + " more"), (3, d), (3, text()),
            (None, None), (None, ""), (4, " "), (4, " "), (None, text())]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id bigint, text string, row int")
    kept = sorted(r.row for r in near_duplicates.drop_near_duplicates(docs).collect())
    # Row 2, 3 or 4 says b; which one is open, as their text is all that tells them apart.
    assert len({2, 3, 4} & set(kept)) == 1
    assert [r for r in kept if r not in (2, 3, 4)] == [0, 7, 8, 9, 10, 11, 12, 13, 14]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [" ".join(word() for _ in range(20)) for _ in range(5)]
    noise = lambda: " ".join(word() for _ in range(30))
    edited = items[1][:50] + "X" + items[1][52:90] + items[1][91:]
    texts = [noise(), f"{noise()}\n{items[0].upper()} {noise()}", f"{noise()} {edited} {noise()}", items[2][:60] + noise(), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id bigint, text string")
    found = decontamination.find_leaks(corpus(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(1, 0, 0), (2, 1, 3)]
    assert decontamination.find_leaks(corpus(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_count_as_whole_lines_only(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote  Faust?"), (2, "who wrote faust?"), (3, " ")], "item_id bigint, text string")
    docs = corpus(spark, ["Quiz:\n WHO wrote Faust? \nGoethe\nwho wrote faust?", "I asked who wrote Faust? twice", "\n\n", None])
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.last_word) for r in found) == [(0, 1, 0, 4), (0, 2, 0, 4)]
    assert {r.doc_id for r in decontamination.drop_leaked(docs, benchmark).collect()} == {1, 2, 3}


def test_leaks_cut_at_the_front_or_after_a_stray_piece_are_found():
    rng = random.Random(12)
    text = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(20))
    item = decontamination.Item(7, text, 0.05)
    finder = decontamination.piece_finder([item])
    for cut in range(1, item.budget + 1):
        assert decontamination.leaks_in(text[cut:] + " and more", [item], finder) == [(7, cut, len(text) - cut)]
    # The item's first piece stands again in its middle, and all pieces before that are changed.
    first = text[:len(text) // (item.budget + 1)]
    item = decontamination.Item(8, text[:70] + first + text[70:], 0.05)
    (_, _), *pieces = item.pieces()
    changed = list(item.text)
    for at in [0, *[offset for offset, _ in pieces if offset < 70]]:
        changed[at] = "X"
    edits = changed.count("X")
    assert edits <= item.budget
    assert decontamination.leaks_in("".join(changed), [item], decontamination.piece_finder([item])) == [(8, edits, len(item.text))]


def test_edit_search_equals_the_textbook_table():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (9, 25))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for i, x in enumerate(item, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (x != c)))
            row, best = new, min(best, new[-1])
        assert decontamination.Item(0, item, 0.1).nearest(text)[0] == best


def test_section_tokens_add_up_to_those_of_the_whole_text(spark):
    import tiktoken
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["One line", "Zwei Zeilen, größer\n\n\n  𝄞 und eine dritte\n", "\n", "", None]
    for rule in token_counts.RULES:
        rows = token_counts.count_tokens(corpus(spark, texts), ranks, rule=rule).collect()
        for i, text in enumerate(texts):
            own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
            assert sum(r.n_tokens for r in own) == len(whole.encode_ordinary(text or ""))
            assert "".join(text[r.start:r.end] for r in own) == (text or "")


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    languages = {"aa": "the and with from this that have ing er on".split(), "bb": "que los del para una ción mente el ar".split()}
    rows = [(i, " ".join("".join(rng.choices(parts, k=2)) for _ in range(12)), "s", name)
            for i, (name, parts) in enumerate(list(languages.items()) * 60)]
    learned = language_id.training_words(spark.createDataFrame(rows[:80], DOCS))
    judged = language_id.predict_language(spark.createDataFrame([*rows[80:], (500, None, "s", None), (501, "12 !", "s", None)], DOCS), learned)
    found = {r.doc_id: (r.lang_pred, r.lang) for r in judged.collect()}
    assert found.pop(500)[0] == found.pop(501)[0] == "und"
    assert sum(a == b for a, b in found.values()) >= 0.95 * len(found)


def test_learning_reads_whole_texts_and_counts_copies_once(spark):
    late = "start " * 5000 + "Ende-Wort"
    rows = [(i, t, "s", "aa") for i, t in enumerate([late] * 50 + ["start neu 12", None, "--"])] + [(60, "x", "s", None)]
    docs = spark.createDataFrame(rows, DOCS)
    assert language_id.training_words(docs) == {"aa": ["endewort", "neu", "start"]}
    assert language_id.training_words(docs, words=1) == {"aa": ["start"]}
    assert language_id.training_words(docs.limit(0)) == {}


def test_automaton_knows_exactly_the_substrings():
    words = ["banana", "bandana", "nab", "abba"]
    automaton = language_id.SuffixAutomaton(words)
    every = {w[i:j] for w in words for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    rng = random.Random(7)
    for _ in range(500):
        piece = "".join(rng.choices("abdn", k=rng.randrange(1, 6)))
        assert (automaton.phrases(piece) == 1) == (piece in every)


def test_mix_comes_near_its_targets_and_is_repeatable(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 5, 50, 900]), source) for i, source in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, size bigint, source string")
    taken = {s: (sum(r.copies * r.size for r in got), got[0].target) for s in ("a", "b", None)
             for got in [[r for r in mixing.balanced_copies(docs, block=200).collect() if r.source == s]]}
    total = sum(r[1] for r in rows)
    assert abs(sum(target for _, target in taken.values()) - total) < 1e-3
    assert all(abs(words - target) < 0.02 * target + 900 for words, target in taken.values())
    first, again = (sorted(mixing.balanced_copies(docs).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again and max(r.copies for r in first) <= 3
    assert mixing.balanced_copies(docs.limit(0)).count() == 0


def test_word_scores_and_perplexity(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["red fish", "blue bird", "old tree", f"x{i}"], [5, 3, 2, 1], k=20)) for i in range(60)]
    docs = corpus(spark, [*texts, None, "unseen words"])
    found = {r.doc_id: r for r in pitman_yor.score_texts(docs, F.col("doc_id") < 40).collect()}
    counts = Counter(w for t in texts[:40] for w in [*t.split(), ""])
    assert found[0].train_tokens == counts.total() and found[60].n_tokens == 1 and found[61].n_known == 1
    for i in (0, 45, 60, 61):
        words = [*([*texts, "", "unseen words"][i].split()), ""]
        assert abs(found[i].base_score - sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)) < 1e-9
    held_out = [found[i] for i in range(40, 60)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_scores_know_which_word_follows_which(spark):
    rng = random.Random(10)
    pairs = [(f"{i}e", f"{i}s") for i in range(30)]
    text = lambda chosen: " ".join(w for pair in chosen for w in pair)
    held_out = rng.choices(pairs, k=20)
    swapped = [(a, held_out[i - 1][1]) for i, (a, _) in enumerate(held_out)]
    docs = corpus(spark, [*[text(rng.choices(pairs, k=20)) for _ in range(60)], text(held_out), text(swapped)])
    found = {r.doc_id: r for r in pitman_yor.score_texts(docs, F.col("doc_id") < 60).collect()}
    assert abs(found[60].base_score - found[61].base_score) < 1e-6
    assert found[60].score > found[61].score + 10


def test_chances_of_all_words_after_a_context_add_up_to_one(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(6)]
    training = corpus(spark, [" ".join(rng.choices(words, [9, 5, 3, 2, 1, 1], k=30)) for _ in range(20)])
    asked = corpus(spark, [f"w0 w1 {w}" for w in [*words, "new"]] + ["w0 w1"])
    found = pitman_yor.grams(asked).select(*pitman_yor.GRAM, F.lit(0).alias("n"))
    counts = pitman_yor.grams(training).select(*pitman_yor.GRAM, F.lit(1).alias("n")).union(found).groupBy(*pitman_yor.GRAM).agg(F.sum("n").alias("n"))
    w0, w1 = (int(x) for x in pitman_yor.word_hashes([b"w0", b"w1"]).view("int64"))
    chances = pitman_yor.gram_chances(counts, len(words) + 1).where((F.col("before_2") == w0) & (F.col("before_1") == w1))
    assert abs(chances.agg(F.sum("chance")).first()[0] - 1) < 1e-9


def test_scores_agree_however_many_places_share_the_words(spark):
    # Made-up texts; "the" is so frequent that several places share what follows it.
    rng = random.Random(12)
    texts = [" ".join(rng.choice(["the", f"n{rng.randrange(30)}", f"v{rng.randrange(300)}"]) for _ in range(60)) for _ in range(600)]
    docs = corpus(spark, [*texts, None, texts[0]])
    one, many = ({r.doc_id: r for r in pitman_yor.score_texts(docs, F.col("doc_id") < 500, place_letters=letters).collect()} for letters in (10**7, 24000))
    assert one.keys() == many.keys() == set(range(602)) and one[0].train_tokens == 500 * 61
    for i, row in one.items():
        assert row[:4] == many[i][:4] and abs(row.base_score - many[i].base_score) < 1e-7
    held_out = [sum(found[i].score for i in range(500, 600)) for found in (one, many)]
    assert abs(held_out[0] - held_out[1]) < 0.01 * abs(held_out[0])


def test_words_travel_in_few_bytes(spark):
    # Every word goes to its place with the two before it: 24 bytes as hashes. Made-up words, some frequent and most rare.
    rng = random.Random(13)
    docs = corpus(spark, [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(400)) for _ in range(300)])
    docs = docs.select("doc_id", F.xxhash64("text").alias("same"), F.lit(1).cast("bigint").alias("learned"), "text")
    deal = pitman_yor.deal_for(docs, 100_000)
    sizes = [F.length(x) for x in ("doc", "n", "names", *pitman_yor.GRAM)]
    sent = pitman_yor.text_blocks(docs, deal).agg(F.sum(sum(sizes[1:], sizes[0]))).first()[0]
    assert deal.places > 3 and sent < 9 * 300 * 401


def test_texts_settle_their_language_and_gibberish_is_left_out(spark):
    # Two made-up languages; some labels are wrong or missing, and some texts are random letters.
    rng = random.Random(14)
    parts = {"aa": "the and with from this that have ing er on".split(), "bb": "que los del para una ción mente el ar".split()}
    text = lambda name: " ".join("".join(rng.choices(parts[name], k=rng.randrange(1, 5))) for _ in range(60))
    noise = lambda: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(60))
    right = [(text(name), "s", name) for name in ["aa", "bb"] * 100]
    wrong = [(text("aa"), "s", "bb") for _ in range(5)] + [(text("bb"), "s", None) for _ in range(5)]
    dropped = [(noise(), "s", label) for label in ("aa", "bb", None)] + [("12 !", "s", "aa"), (None, "s", "aa")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate([*right, *wrong, *dropped])], DOCS)
    found = {r.doc_id: r.lang for r in language_id.settle_languages(docs).collect()}
    assert found == dict(enumerate(["aa", "bb"] * 100 + ["aa"] * 5 + ["bb"] * 5))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.settle_languages(unlabelled).count() == docs.count()


def test_long_white_space_gives_the_same_tokens(monkeypatch):
    import re
    import tiktoken
    ranks = {bytes([b]): b for b in range(256)} | {b" " * n: 254 + n for n in range(2, 9)} | {b" a": 300, b"\n ": 301}
    encodings = [tiktoken.Encoding(n, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for n, p in (("words", token_counts.PATTERN), ("whole", "(?s).+"))]
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("10000", "5")))
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(["a", " ", " " * 7, "\n", "\u3000", "1", ".", " \n" * 4]) for _ in range(12))
        assert token_counts.encoded(text, *encodings).tolist() == encodings[0].encode(text)
    monkeypatch.undo()
    assert len(token_counts.encoded("a" + " " * 1_000_000 + "a", *encodings)) > 100_000
