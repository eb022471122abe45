"""Quality rules on whole texts, with functions that Spark runs itself.

Counts of words, symbols and repetition decide first.  Then the text's shares of
character classes and of common words are compared with those of ordinary prose by
the Jensen-Shannon distance; the closest language counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: Shares of characters in ordinary prose: capitals, digits, white space, punctuation, symbols, letters outside
#: ASCII, small letters.
PROSE_CLASSES = {
    "en": (0.03, 0.005, 0.17, 0.025, 0.0, 0.0, 0.77),
    "de": (0.05, 0.005, 0.15, 0.025, 0.0, 0.02, 0.75),
    "fr": (0.025, 0.005, 0.165, 0.025, 0.0, 0.04, 0.74),
    "es": (0.025, 0.005, 0.165, 0.025, 0.0, 0.03, 0.75),
}
#: Common words and how often each occurs in a thousand words of prose.
COMMON_WORDS = {
    "en": {"the": 60, "of": 32, "and": 28, "to": 26, "in": 22, "a": 21, "is": 11, "that": 11, "for": 9, "it": 9, "was": 8, "on": 7, "with": 7},
    "de": {"die": 34, "der": 33, "und": 28, "in": 19, "zu": 13, "den": 12, "das": 12, "nicht": 9, "von": 9, "sie": 8, "ist": 8, "des": 8, "mit": 8},
    "fr": {"de": 45, "la": 28, "le": 23, "et": 20, "les": 19, "des": 17, "en": 14, "un": 13, "du": 12, "une": 11, "que": 10, "est": 9, "dans": 8},
    "es": {"de": 55, "la": 36, "que": 29, "el": 27, "en": 25, "y": 25, "a": 19, "los": 15, "se": 12, "del": 11, "las": 10, "un": 9, "por": 8},
}


def _only(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are of a class, given as inside ``[...]``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _repeated_words(grams: str) -> Column:
    """Words covered by windows that occur twice or more; ``grams`` holds (hash, place) in order."""
    near = lambda i, step: F.get(F.col(grams), i + step)["h"]
    twice = F.filter(grams, lambda g, i: near(i, -1).eqNullSafe(g["h"]) | near(i, 1).eqNullSafe(g["h"]))
    return F.sort_array(F.transform(twice, lambda g: g["i"]))


def text_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds ``words`` and the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACE}]")))
    windows = F.transform(
        "words", lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i"))
    )
    gaps = F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3))))
    return (
        docs.withColumn("words", F.array_remove(F.split(text, f"[{SPACE}]+"), ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(text).cast("long") - _only(text, SPACE))
        .withColumn("n_symbols", _only(text, SYMBOLS))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_grams", F.sort_array(F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0)))))
        .withColumn("_places", _repeated_words("_grams"))
        .withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0), lambda a, b: a + b).cast("long"))
        .drop("_lines", "_grams", "_places")
    )


def _distance(shares: Column, reference: tuple[float, ...]) -> Column:
    """Jensen-Shannon distance (0 to 1) of two distributions."""

    def part(p: Column, q: Column) -> Column:
        half = (p + q) / 2
        term = lambda x: F.when(x > 0, x * F.log2(x / half)).otherwise(0.0)
        return (term(p) + term(q)) / 2

    total = sum(reference)
    parts = F.zip_with(shares, F.array(*[F.lit(x / total) for x in reference]), part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def _shares(numbers: str) -> Column:
    """The parts of an array of counts; zeros stay zeros."""
    total = F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
    return F.transform(numbers, lambda n: n / F.greatest(total, F.lit(1.0)))


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_class_distance: float = 0.25,
    max_word_distance: float = 0.6,
    min_common: int = 20,
) -> DataFrame:
    """Counts and a verdict for every whole text.

    Returns id_col, n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    three-word windows that occur twice or more), base_failed (too few words, or too many
    of them repeated), class_distance, word_distance and kept.

    A text is kept unless the base rules fail, its character classes lie further than
    ``max_class_distance`` from every language, or its common words further than
    ``max_word_distance``.  With fewer than ``min_common`` common words the latter says
    nothing and is null.

    A null text counts as empty and fails the base rules.  One row comes out for each row,
    repeated or not, also with a null id; other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    listed = sorted({w for words in COMMON_WORDS.values() for w in words})
    text = F.col("text")
    classes = [_only(text, x) for x in ("A-Z", "0-9", SPACE)]
    classes += [_only(text, r"!\"'()+,\-./:;=?@\[\\\]^_`{}~"), F.col("n_symbols"), _only(text, r"\x{80}-\x{10FFFF}")]
    measured = (
        text_counts(source, "text")
        .withColumn("_common", F.filter("words", lambda w: w.isin(listed)))
        .withColumn("_marked", F.concat(F.lit("\x01"), F.array_join("_common", "\x02\x01"), F.lit("\x02")))
        .withColumn("_n_common", F.size("_common"))
        .drop("words", "_common")
        .withColumn("_classes", F.array(*classes))
    )
    rest = F.length("text") - F.aggregate("_classes", F.lit(0).cast("long"), lambda a, b: a + b)
    number = lambda w: (F.length("_marked") - F.length(F.replace(F.col("_marked"), F.lit(f"\x01{w}\x02"), F.lit("")))) / (len(w) + 2)
    groups = {"_class_shares": [*[F.get("_classes", F.lit(i)).cast("double") for i in range(len(classes))], rest.cast("double")]}
    groups |= {f"_words_{name}": [number(w) for w in words] for name, words in COMMON_WORDS.items()}
    # Counts first and shares after, so that no count is worked out anew for every share.
    measured = measured.withColumns({name: F.array(*counts) for name, counts in groups.items()})
    measured = measured.withColumns({name: _shares(name) for name in groups})
    class_distance = F.least(*[_distance(F.col("_class_shares"), ref) for ref in PROSE_CLASSES.values()])
    word_distance = F.least(*[_distance(F.col(f"_words_{name}"), tuple(ref.values())) for name, ref in COMMON_WORDS.items()])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    judged = measured.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        class_distance.alias("class_distance"),
        F.when(F.col("_n_common") >= min_common, word_distance).alias("word_distance"),
    )
    close = (F.col("class_distance") <= max_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return judged.withColumn("kept", ~F.col("base_failed") & close)
