"""Score documents for toxicity with boosted trees over a few dense features.

The lexicon is learned from labelled documents: words, and four-letter word
beginnings (for inflected and compound forms), that stand in many different
contexts of toxic documents and hardly ever in others.  The trees see how
dense such words are and how near to a "you", and rates of capitals,
exclamation and question marks and disguised spellings.  Isotonic regression
on labelled rows that the trees have not seen turns their output into a
probability.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.session import materialize

#: Labelled documents used for training, at most; more hardly change the model.
TRAINING_ROWS = 20_000
#: A lexicon entry has at least so many different preceding words in toxic
#: documents and is so many times more frequent there than in others.
MIN_CONTEXTS, MIN_RATIO = 8, 20
#: Entries, those with most contexts first; they are part of the query plan.
LEXICON_ENTRIES = 1_000
#: Letters of a word beginning, and words between an entry and a "you" near it.
STEM_LETTERS, NEAR_WORDS = 4, 5

SECOND_PERSON = ("you your yours yourself ur u du dich dir dein deine deiner ihr euch euer "
                 "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros").split()

FEATURES = ["hits", "density", "near_you", "capitals", "marks", "disguised", "length"]


def with_words(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns, text (NULL as empty) and its lower-cased words."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}@$*]+"), "")
    return docs.select(*columns, text.alias("text"), words.alias("words"))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Words, and beginnings followed by ``*``, typical of toxic rows of ``labelled`` (text, toxic)."""
    size = F.char_length("text")
    n_toxic, n_clean = labelled.agg(F.sum(size * F.col("toxic")), F.sum(size * (1 - F.col("toxic")))).first()
    entries = with_words(labelled, "toxic").select("toxic", F.explode(F.flatten(F.expr(f"""
        transform(words, (w, i) -> array(
          named_struct('entry', w, 'before', get(words, i - 1)),
          named_struct('entry', if(length(w) > {STEM_LETTERS}, concat(left(w, {STEM_LETTERS}), '*'), null),
                       'before', get(words, i - 1))))"""))).alias("e")).where("e.entry is not null")
    seen = entries.groupBy("e.entry", "e.before").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    ratio = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
    # Frequencies are by length of text.
    found = seen.groupBy("entry").agg(
        F.count_if(F.col("toxic") > 0).alias("contexts"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
    ).where((F.col("contexts") >= MIN_CONTEXTS) & (ratio >= MIN_RATIO))
    return [r[0] for r in found.orderBy(F.desc("contexts"), "entry").limit(LEXICON_ENTRIES).collect()]


def features(docs: DataFrame, lexicon: list[str], *columns: str) -> DataFrame:
    """The columns and FEATURES of each row; an empty text has none above 0."""
    whole = [e for e in lexicon if not e.endswith("*")]
    stems = [e[:-1] for e in lexicon if e.endswith("*")]

    def listed(word: Column) -> Column:
        return word.isin(*whole, "") | F.left(word, F.lit(STEM_LETTERS)).isin(*stems, "")

    def share(part: Column, of: Column) -> Column:
        return part / F.greatest(of, F.lit(1))

    def taken(pattern: str) -> Column:
        return F.char_length("text") - F.char_length(F.regexp_replace("text", pattern, ""))

    places = F.filter(F.transform("words", lambda w, i: F.when(listed(w), i).otherwise(-1)), lambda i: i >= 0)
    you = F.array(*map(F.lit, SECOND_PERSON))
    near = F.filter("places", lambda i: F.arrays_overlap(
        F.slice("words", F.greatest(i + 1 - NEAR_WORDS, F.lit(1)), F.lit(2 * NEAR_WORDS + 1)), you))
    n_words, n_chars = F.size("words"), F.char_length("text")
    disguised = F.regexp_count("text", F.lit(r"\p{L}[0-9@$*]+\p{L}|(\p{L})\1\1"))
    return with_words(docs, *columns).withColumn("places", places).select(
        *columns,
        F.size("places").cast("double").alias("hits"),
        share(F.size("places"), n_words).alias("density"),
        share(F.size(near), F.size("places")).alias("near_you"),
        share(taken(r"\p{Lu}+"), n_chars).alias("capitals"),
        share(taken("[!?]+"), n_chars).alias("marks"),
        share(disguised, n_words).alias("disguised"),
        F.log1p(n_words.cast("double")).alias("length"),
    )


def train_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Callable[..., DataFrame]:
    """A function (docs, *columns) that returns the columns and each row's ``score``.

    ``labels`` has the key and toxic (0 or 1); other values are left out.  At
    most TRAINING_ROWS labelled rows, chosen by a hash of the key, are used.
    Without labels of both kinds all rows get the share of toxic labels (0
    without any).
    """
    chosen = labels.where("toxic in (0, 1)").select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key").limit(TRAINING_ROWS)
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select("_key", "text", "toxic")
    sample = materialize(sample.select("_key", F.coalesce("text", F.lit("")).alias("text"), "toxic"))
    toxic_share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if toxic_share in (0, 1):
        return lambda rows, *columns: rows.select(*columns, F.lit(float(toxic_share)).alias("score"))

    lexicon = learn_lexicon(sample)
    table = materialize(features(sample, lexicon, "_key", "toxic").coalesce(4))
    fitted = F.pmod(F.xxhash64("_key", F.lit("fit")), F.lit(4)) > 0
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, seed=1),
    ]).fit(table.where(fitted))

    def raw_score(rows: DataFrame, *columns: str) -> DataFrame:
        return trees.transform(rows).select(*columns, vector_to_array("probability")[1].alias("raw"))

    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated")
    steps = calibration.fit(raw_score(table.where(~fitted), "toxic"))

    def score(rows: DataFrame, *columns: str) -> DataFrame:
        # A thousandth of the trees' own output keeps rows of one step in order.
        scored = steps.transform(raw_score(features(rows, lexicon, *columns), *columns))
        return scored.select(*columns, (0.999 * F.col("calibrated") + 0.001 * F.col("raw")).alias("score"))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """key, held_out, score, predicted: one row per row of ``docs``.

    Keys whose crc32 (as text) is a multiple of 5 are held out: their labels
    are not used.  predicted is 1 from a score of 0.5 on.
    """
    held_out = F.crc32(F.col(key).cast("string")) % 5 == 0
    score = train_scorer(docs, labels.where(~held_out), key)
    return score(docs, key).select(
        key, held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
