"""Language of a text by cross-parsing: how few phrases of a known language does it take to write it?

For every language, a suffix automaton holds the words of labelled texts. A new word is cut,
from the left, into the longest pieces that occur in them. A text's phrases per letter are low
in its own language and high in others; the lowest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import stored

UNKNOWN = "und"
# Parsed words to remember per task before starting over.
REMEMBERED = 400_000
# Distinct words from which a language is known well enough to overrule a label or reject a text.
ENOUGH_WORDS = 1000
# A label is wrong if the text is this much shorter in another language.
CLEAR_SCORE = 0.1
# Texts in no known language are cut more often than every third letter.
MOST_CUTS = 1 / 3


class SuffixAutomaton:
    """All substrings of the given words; `phrases` cuts a word into the longest of them."""

    def __init__(self, words: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        for word in words:
            last = 0
            for letter in word:
                last = self._extend(last, letter)

    def _extend(self, last: int, letter: str) -> int:
        known = self.next[last].get(letter)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, letter, known)
        state = self._state({}, self.length[last] + 1)
        while last >= 0 and letter not in self.next[last]:
            self.next[last][letter] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            known = self.next[last][letter]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, letter, known)
        return state

    def _state(self, edges: dict[str, int], length: int) -> int:
        self.next.append(edges)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, letter: str, known: int) -> int:
        copy = self._state(dict(self.next[known]), self.length[last] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.next[last].get(letter) == known:
            self.next[last][letter] = copy
            last = self.link[last]
        return copy

    def phrases(self, word: str) -> int:
        """Number of pieces; a letter that no word has is a piece of its own."""
        count, state = 1, 0
        for letter in word:
            state = self.next[state].get(letter, -1)
            if state < 0:
                count += 1
                state = self.next[0].get(letter, 0)
        return count


class Parsed(dict):
    """Letters of a word, one for the word, and its phrase counts in every language, worked out when first asked for.

    The counts stand in one integer, 40 bits each, so that adding up a text's words takes one sum.
    """

    def __init__(self, languages: list[SuffixAutomaton]) -> None:
        super().__init__()
        self.languages = languages

    def __missing__(self, word: str) -> int:
        letters = "".join(filter(str.isalpha, word))
        counts = len(letters)
        if letters:
            counts |= 1 << 40
            # The marks at both ends make endings and whole words count as pieces.
            for n, language in enumerate(self.languages, 2):
                counts |= language.phrases(f"<{letters}>") << 40 * n
        self[word] = counts
        return counts

    def totals(self, text: str) -> list[int]:
        """Letters and words of the text, then its phrases in each language."""
        total = sum(map(self.__getitem__, text.lower().split()))
        return [total >> 40 * n & (1 << 40) - 1 for n in range(len(self.languages) + 2)]


def training_words(labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = 200, words: int = 50_000) -> dict[str, list[str]]:
    """Distinct words per language from a bounded sample of labelled texts, each read whole.

    For every language, ``texts`` different texts teach at most ``words`` words: those that most of the
    texts hold, then the first by name. A hash of the text picks the sample, so repeated rows count once
    and reruns agree.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    turn = Window.partitionBy("lang").orderBy("hash")
    chosen = usable.select("lang", "hash").distinct().withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= texts)
    # Stored, its size is known before the join, so that Spark needn't shuffle all texts to find a few.
    sample = usable.join(stored(chosen.drop("turn")), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    found = sample.select("lang", F.explode(F.array_distinct(F.split(F.lower("text"), r"(?U)\s+"))).alias("word"))
    counted = found.select("lang", F.regexp_replace("word", r"\P{L}", "").alias("word")).where("word <> ''").groupBy("lang", "word").count()
    common = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    learned: dict[str, list[str]] = {}
    for row in counted.withColumn("turn", F.row_number().over(common)).where(F.col("turn") <= words).select("lang", "word").collect():
        learned.setdefault(row["lang"], []).append(row["word"])
    return {name: sorted(learned[name]) for name in sorted(learned)}


def predict_language(docs: DataFrame, words: dict[str, list[str]], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``cuts`` to each row.

    ``score`` is how much shorter the text is in its language than in the next best, from 0 (no
    difference) to 1. ``cuts`` is how often its words must be cut to write them in that language, per
    letter: 0 if all are known, over a half for random letters. A text that is null or has no letter gets ``und`` and zeros, and so does every
    text if nothing was learned; of equal languages the first by name wins. Only the text counts,
    so repeated texts get the same answer. Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "cuts")
    names = list(words)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parsed = Parsed([SuffixAutomaton([f"<{w}>" for w in shared.value[name]]) for name in names])
        for batch in batches:
            out = []
            for value in batch:
                if len(parsed) > REMEMBERED:
                    parsed.clear()
                out.append(_best(value, parsed, names))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "cuts"])

    # Spark repeats deterministic functions for filters on their results; parsing once is enough.
    judge = F.pandas_udf(predict, "lang_pred string, score double, cuts double").asNondeterministic()
    return docs.withColumn("_judged", judge(F.col(text))).select(*docs.columns, "_judged.lang_pred", "_judged.score", "_judged.cuts")


def _best(text: str | None, parsed: Parsed, names: list[str]) -> tuple[str, float, float]:
    letters, words, *phrases = parsed.totals(text or "")
    if not letters or not names:
        return UNKNOWN, 0.0, 0.0
    best, *others = sorted(range(len(names)), key=phrases.__getitem__)
    return names[best], 1 - phrases[best] / phrases[others[0]] if others else 1.0, (phrases[best] - words) / letters


def settle_languages(docs: DataFrame) -> DataFrame:
    """``docs`` in a known language, with ``lang`` filled in where it is missing and corrected where the text contradicts it.

    Each half of the documents is judged by what the other half's labels teach, so that no text
    vouches for its own label. Texts without letters and those that fit no language are left out. A
    label that the other half hardly knows stands. If no document has a label, all are kept.
    """
    half = F.coalesce(fold(F.col("doc_id"), 2), F.lit(0))
    learned = [training_words(docs.where(half == n)) for n in (0, 1)]
    if not any(learned):
        return docs
    parts = []
    for n in (0, 1):
        words = learned[1 - n] or learned[n]
        known = [name for name, found in words.items() if len(found) >= ENOUGH_WORDS]
        judged = predict_language(docs.where(half == n), words)
        sure = F.col("lang_pred").isin(known) & (F.col("lang").isNull() | F.col("lang").isin(known))
        fits = (F.col("lang_pred") != UNKNOWN) & ~(sure & (F.col("cuts") > MOST_CUTS))
        lang = F.when(F.col("lang").isNull() | sure & (F.col("score") >= CLEAR_SCORE), F.col("lang_pred")).otherwise(F.col("lang"))
        parts.append(judged.where(fits).withColumn("lang", lang).select(*docs.columns))
    return parts[0].unionByName(parts[1])


def fold(doc_id: Column, parts: int) -> Column:
    """A document's part by the checksum of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    words = training_words(docs.where(fold(F.col("doc_id"), 4) != 2))
    return predict_language(docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "text"), words).drop("text", "cuts")
