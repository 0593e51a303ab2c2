"""Quality rules for documents: repetition counts and divergence from a language's usual text.

Two histograms of each document, of its character classes and of its
language's common words, are compared with those of the language by the
Jensen-Shannon distance (0 to 1).  The common words and the languages'
histograms are learned from the whole corpus, so any language will do.  A
document stays if its distances are usual, both among all documents of its
language and among those of about its length, since short texts are farther
from any histogram by chance alone.  Its language is the one that it has the most
common words of; the given one only counts if it has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.session import materialize, sized_broadcast

#: Documents with fewer words fail; shorter histograms say too little.
MIN_WORDS = 50
#: Percentage of words in repeated 3-word windows above which a document fails.
MAX_REPEATED_PERCENT = 50
#: A distance is usual up to so many standard deviations above the mean.
USUAL_DEVIATIONS = 3
#: Largest distances from the language, also where few documents say what is usual.
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.95

#: Common words of a language: so many that the most of its documents have.
WORDS_PER_LANGUAGE = 30

#: Character classes, taken out of the text one after the other; the rest is a class too.
CHARACTER_CLASSES = (r"[a-z]+", r"\s+", r"[^\x00-\x7F]+", r"[A-Z]+", r"[.,;:!?'\"()-]+", r"[0-9]+")

_WORD_BREAK = r"[\x20\x09-\x0D]+"
_LETTER_BREAK = r"[\x00-\x60\x7B-\x7F]+"

_WINDOWS = """
if(size(words) < 3, cast(array() as array<bigint>),
   transform(slice(words, 3, size(words)), (third, i) -> xxhash64(words[i], words[i + 1], third)))
"""
#: Starts of 3-word windows found more than once, in order.  Window hashes are
#: sorted with their place in the low bits, so equal windows become neighbours.
#: Most texts repeat no window and need no sorting.
_PACKED_WINDOWS = """
if(size(array_distinct(hashes)) = size(hashes), cast(array() as array<bigint>),
   sort_array(transform(hashes, (h, i) -> shiftleft(h, place_bits) | i)))
"""
_REPEATED_STARTS = """
sort_array(transform(
  filter(windows, (w, i) ->
    coalesce(shiftrightunsigned(w, place_bits) = shiftrightunsigned(get(windows, i - 1), place_bits), false)
    or coalesce(shiftrightunsigned(w, place_bits) = shiftrightunsigned(get(windows, i + 1), place_bits), false)),
  w -> w & (shiftleft(1L, place_bits) - 1)))
"""


def base_measures(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Key, lang, word, symbol and repetition counts and ``characters``, the size of each class."""
    base = docs.select(key, "lang", F.coalesce("text", F.lit("")).alias("text")).select(
        "*",
        F.array_remove(F.split("text", _WORD_BREAK), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.col("text").alias("rest0"),
    )
    base = base.withColumn("place_bits", F.length(F.bin(F.size("words"))))
    base = base.withColumn("hashes", F.expr(_WINDOWS))
    base = base.withColumn("windows", F.expr(_PACKED_WINDOWS))
    base = base.withColumn("starts", F.expr(_REPEATED_STARTS))
    covered = F.expr("aggregate(transform(starts, (s, i) -> least(3, coalesce(get(starts, i + 1) - s, 3))), "
                     "0L, (sum, n) -> sum + n)")
    classes = len(CHARACTER_CLASSES)
    for i, pattern in enumerate(CHARACTER_CLASSES):
        base = base.withColumn(f"rest{i + 1}", F.regexp_replace(f"rest{i}", pattern, ""))
    sizes = [F.char_length(f"rest{i}") - F.char_length(f"rest{i + 1}") for i in range(classes)]
    return base.select(
        key, "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.array(*sizes, F.char_length(f"rest{classes}")).cast("array<double>").alias("characters"),
    )


def common_words(docs: DataFrame) -> DataFrame:
    """lang, word, number: the words that the most documents of each language have, from number 0."""
    words = docs.select("lang", F.explode(F.array_distinct(F.split(F.lower("text"), _LETTER_BREAK))).alias("word"))
    counted = words.where("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    # Compared as it is, the rank limits each task's words before they are shuffled.
    ranked = counted.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= WORDS_PER_LANGUAGE)
    return ranked.select("lang", "word", (F.col("rank") - 1).alias("number"))


def common_word_counts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """_key, spoken, common: the language that a document has the most common words of, and how often it has each.

    The counts are a map from the words' numbers.  Documents without any common word have no row.
    """
    common = sized_broadcast(materialize(common_words(docs).withColumnRenamed("lang", "spoken")))
    words = docs.select(F.col(key).alias("_key"), F.explode(F.split(F.lower("text"), _LETTER_BREAK)).alias("word"))
    counted = words.join(common, "word").groupBy("_key", "spoken", "number").agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    languages = counted.groupBy("_key", "spoken").agg(
        F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("number", "n"))).alias("common"))
    most = F.max_by(F.struct("spoken", "common"), F.struct("all", "spoken"))
    return languages.groupBy("_key").agg(most.alias("most")).select("_key", "most.*")


def _shares(counts: str) -> str:
    """A histogram's shares; all 0 for an empty one."""
    total = f"greatest(1D, aggregate({counts}, 0D, (a, b) -> a + b))"
    # The outer transform binds the total, which is then summed up once, not for every entry.
    return f"transform(array({total}), total -> transform({counts}, n -> n / total))[0]"


#: The counts of a common-word map in the order of the words.
_DENSE = f"transform(sequence(0, {WORDS_PER_LANGUAGE - 1}), i -> coalesce(try_element_at(common, i), 0D))"


def js_distance(p: str, q: str) -> str:
    """SQL for the Jensen-Shannon distance of two share arrays, 0 to 1."""
    terms = " + ".join(f"if({x} > 0, {x} * log2(2 * {x} / (a + b)), 0D)" for x in "ab")
    return f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (a, b) -> {terms}), 0D, (sum, x) -> sum + x) / 2))"


def language_references(histograms: DataFrame) -> DataFrame:
    """_lang, usual_characters, usual_words: the histograms of each language's documents taken together.

    Only documents that passed the base rules count.
    """
    sound = histograms.where("not base_failed")
    characters = F.array(*[F.sum(F.col("characters")[i]) for i in range(len(CHARACTER_CLASSES) + 1)])
    words = F.array(*[F.sum(F.coalesce(F.try_element_at("common", F.lit(i)), F.lit(0.0))) for i in range(WORDS_PER_LANGUAGE)])
    return sound.groupBy(F.col("lang").alias("_lang")).agg(characters.alias("c"), words.alias("w")).select(
        "_lang", F.expr(_shares("c")).alias("usual_characters"), F.expr(_shares("w")).alias("usual_words"))


def known_languages(judged: DataFrame) -> DataFrame:
    """The values of ``lang`` whose sound documents mostly have common words; in others these say nothing."""
    with_words = F.avg((F.col("word_distance") < 1).cast("int"))
    return judged.where("not base_failed").groupBy(F.col("lang").alias("_lang")).agg(with_words.alias("share")).where(
        "share > 0.5").select("_lang")


def within_usual(judged: DataFrame, by: list[str]) -> DataFrame:
    """``judged`` with ``near`` false where a distance is unusual among the sound documents of its group."""
    distances = ["character_distance", "word_distance"]
    usual = judged.where("not base_failed").groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(
        *[(F.avg(d) + USUAL_DEVIATIONS * F.stddev_samp(d)).alias(f"_{d}") for d in distances])
    usual = sized_broadcast(materialize(usual))
    # One document alone has no deviation, and nothing to be unusual against.
    unusual = [F.coalesce(F.col(d) > F.col(f"_{d}"), F.lit(False)) for d in distances]
    joined = judged.join(usual, [F.col(c) == F.col(f"_{c}") for c in by], "left")
    return joined.withColumn("near", F.col("near") & ~(unusual[0] | unusual[1])).select(*judged.columns)


def judge_quality(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts, distances and verdict: one row per row of ``docs``.

    ``docs`` has the key, text and lang; other columns are left out.  A NULL
    or empty text fails the base rules.  A document without any common word
    has word distance 1, which counts against it only in a language whose
    documents mostly have some.  Keys should be unique: rows that share a
    key share their common-word counts.
    """
    docs = docs.select(F.col(key), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    counts = base_measures(docs, key)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    spoken = F.coalesce("spoken", "lang")
    histograms = materialize(counts.withColumn("base_failed", failed).join(
        common_word_counts(docs, key), F.col(key) == F.col("_key"), "left").withColumn("lang", spoken).drop("_key", "spoken"))
    languages = sized_broadcast(materialize(language_references(histograms)))
    judged = (
        histograms.join(languages, F.col("lang") == F.col("_lang"), "left")
        .withColumn("p", F.expr(_shares("characters")))
        .withColumn("character_distance", F.expr(js_distance("p", "usual_characters")))
        .withColumn("dense", F.expr(_DENSE))
        .withColumn("p", F.expr(_shares("dense")))
        .withColumn("word_distance", F.when(F.col("common").isNull(), 1.0).otherwise(F.expr(js_distance("p", "usual_words"))))
    )
    near = F.col("character_distance") <= MAX_CHARACTER_DISTANCE
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = materialize(judged.select(
        key, *measures, "character_distance", "word_distance",
        F.coalesce(near, F.lit(False)).alias("near"),
        "lang",
        F.length(F.bin("n_words")).alias("length"),
    ))
    known = sized_broadcast(materialize(known_languages(judged)))
    usual_words = F.col("_lang").isNull() | (F.col("word_distance") <= MAX_WORD_DISTANCE)
    judged = judged.join(known, F.col("lang") == F.col("_lang"), "left").withColumn(
        "near", F.col("near") & usual_words).drop("_lang")
    for group in (["lang"], ["lang", "length"]):
        judged = within_usual(judged, group)
    return judged.select(
        key, *measures, (~F.col("base_failed") & F.col("near")).alias("kept"), "character_distance", "word_distance")
