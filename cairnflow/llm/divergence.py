"""Tell documents that read like their language from junk, by how far their histograms diverge.

A document's character classes and common words are counted and compared with
those of all documents in the same language, by Jensen-Shannon distance (0: the
same shares, 1: nothing in common). Plain counts of words, symbols, repeated
lines and repeated word windows go with them. Short documents have no reliable
histogram, so lengths guard both comparisons.

Everything is column expressions: one pass counts, and a narrow table of counts
feeds both the references and the verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.llm.ascii import split_words
from cairnflow.session import written

# Frequent function words of English, German, French and Spanish, each word once.
COMMON_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "are", "with", "be", "from",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "ein", "eine",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "sur", "pas",
    "el", "y", "los", "se", "del", "las", "por", "con", "no", "para", "al", "lo", "como",
]
COMMON_WORDS = list(dict.fromkeys(COMMON_WORDS))

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A word histogram needs more words than a character histogram to settle.
MIN_WORDS_FOR_HISTOGRAM = 100
# A histogram of n words strays from its language by chance, by a multiple of 1 / sqrt(n).
MAX_CHARACTER_DISTANCE, CHARACTER_NOISE = 0.15, 0.5
MAX_WORD_DISTANCE, WORD_NOISE = 0.2, 1.0
PLACE_BITS = 24
NEW_COLUMNS = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "words"}


def repeated_window_words(docs: DataFrame, words: str, out: str, size: int = 3) -> DataFrame:
    """Add ``out``: how many words lie in a window of ``size`` words that occurs twice or more in the row.

    Windows are compared by 64-bit hash. To find the equal ones a hash is cut to
    make room for its place, the numbers are sorted, and neighbours that agree
    are confirmed by their full hashes.
    """
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])
    hashes = F.when(F.size(words) > size, F.transform(F.sequence(F.lit(0), F.size(words) - size), window))
    low = (1 << PLACE_BITS) - 1
    packed = F.transform("_hashes", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("bigint")))
    some = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    place = lambda v: v.bitwiseAND(F.lit(low)).cast("int")
    full = lambda v: F.get("_hashes", place(v))

    def twin(v: Column, i: Column) -> Column:
        return F.coalesce(full(v) == full(F.get("_packed", i - 1)), F.lit(False)) | \
            F.coalesce(full(v) == full(F.get("_packed", i + 1)), F.lit(False))

    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    def add(done: Column, at: Column) -> Column:
        return F.struct((done["n"] + size - F.greatest(done["end"] - at, F.lit(0))).alias("n"), (at + size).alias("end"))
    return (docs.withColumn("_hashes", hashes)
            .withColumn("_packed", F.when(some, F.sort_array(packed)))
            .withColumn("_places", F.when(F.col("_packed").isNotNull(),
                                          F.sort_array(F.transform(F.filter("_packed", twin), place))))
            .withColumn(out, F.coalesce(F.aggregate("_places", zero, add, lambda done: done["n"]), F.lit(0)).cast("bigint"))
            .drop("_hashes", "_packed", "_places"))


def count_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of each text: words, symbols, repeats, character classes and common words. NULL counts as empty."""
    removed = lambda column, pattern: F.regexp_replace(column, pattern, "")
    line = r"[^\x20\x09-\x0D]"
    rows = docs.withColumn("_text", F.coalesce(docs[text], F.lit("")))
    rows = (rows.withColumn("_words", split_words(F.col("_text")))
            .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(line)))
            .withColumn("_common", F.filter("_words", lambda w: w.isin(COMMON_WORDS))))
    rows = repeated_window_words(rows, "_words", "n_repeat_words")
    rows = (rows.withColumn("_solid", F.array_join("_words", ""))
            .withColumn("_no_lower", removed("_solid", "[a-z]+"))
            .withColumn("_marks", removed("_no_lower", r"[A-Z]+|[^\x00-\x7F]+"))
            .withColumn("_no_upper", removed("_no_lower", "[A-Z]+")))
    n = F.char_length
    symbols = n("_marks") - n(removed("_marks", r"[#*$%&|<>]+"))
    digits = n("_marks") - n(removed("_marks", "[0-9]+"))
    classes = [n("_text") - n("_solid"), n("_solid") - n("_no_lower"), n("_no_lower") - n("_no_upper"),
               n("_no_upper") - n("_marks"), digits, symbols, n("_marks") - digits - symbols]
    # Count the distinct ones alone: a text holds few of the common words.
    found = F.array_distinct("_common")
    rows = rows.withColumn("_found", F.map_from_arrays(found, F.transform(
        found, lambda w: F.size("_common") - F.size(F.array_remove("_common", w)))))
    common = F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda w: F.coalesce(F.try_element_at("_found", w), F.lit(0)))
    return rows.select(
        *[c for c in docs.columns if c != text and c not in NEW_COLUMNS], F.size("_words").cast("bigint").alias("n_words"),
        n("_solid").cast("bigint").alias("word_chars"), symbols.cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"), "n_repeat_words",
        F.array(*classes).alias("characters"), F.array_append(common, F.size("_words") - F.size("_common")).alias("words"))


def shares(counts: Column) -> Column:
    # The one-element array binds the total, which would else be summed anew for each count.
    total = F.greatest(F.aggregate(counts, F.lit(0.0), lambda s, x: s + x), F.lit(1.0))
    return F.transform(F.array(total), lambda t: F.transform(counts, lambda x: x / t))[0]


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, to base 2."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def language_references(counted: DataFrame, language: str) -> DataFrame:
    """Average shares of every character class and common word in each language.

    Every document long enough to be kept counts the same, so one long document of junk moves little.
    """
    average = lambda column, size: F.array(*[F.avg(F.col(column)[i]) for i in range(size)])
    return (counted.where(F.col("n_words") >= MIN_WORDS)
            .select(F.col(language).alias("_language"), shares(F.col("characters")).alias("_c"), shares(F.col("words")).alias("_w"))
            .groupBy("_language").agg(average("_c", 7).alias("_characters"), average("_w", len(COMMON_WORDS) + 1).alias("_words")))


def judge_quality(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Counts, both distances and the verdict ``kept`` for each document, without its text.

    A document fails outright below 50 words or when more than half its words
    lie in repeated windows. NULL and empty texts have zero counts and fail. A
    NULL language is compared with the other documents that have none. Repeated rows are judged alike.
    """
    counted = written(count_text(docs, text), "text-counts")
    references = written(language_references(counted, language), "language-references")
    rows = counted.join(references, counted[language].eqNullSafe(references["_language"]), "left")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumns({
        "base_failed": base_failed, "character_distance": distance(shares(F.col("characters")), F.col("_characters")),
        "word_distance": F.when(F.col("n_words") >= MIN_WORDS_FOR_HISTOGRAM, distance(shares(F.col("words")), F.col("_words")))})
    within = lambda name, most, noise: F.coalesce(F.col(name) <= most + noise / F.sqrt(F.greatest("n_words", F.lit(1))), F.lit(True))
    near = (within("character_distance", MAX_CHARACTER_DISTANCE, CHARACTER_NOISE)
            & within("word_distance", MAX_WORD_DISTANCE, WORD_NOISE))
    return rows.withColumn("kept", ~F.col("base_failed") & near).drop("_language", "_characters", "_words", "characters", "words")


def document_quality(docs: DataFrame) -> DataFrame:
    return judge_quality(docs.select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
