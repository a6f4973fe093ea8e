"""A quality classifier that learns from few labels by co-training two views of a document.

One classifier sees the text: which words occur, and how much of it is symbols, capitals or
repetition. The other sees the page's metadata: source, language, length and layout. In each
round both judge all documents that nobody has labelled, and what one of them is sure of teaches the
other. In the end both are calibrated together on labels kept back, and all documents are scored.

Every whole text is read once and reduced to the features that both classifiers look at. Judging and
scoring read those. Only the rows that a single fit sees are bounded in number.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.storage import checkpointed, stored

_BETWEEN_WORDS = r"""[\s.,;:!?()\[\]"'«»]+"""
_MEASURES = ["symbol_share", "bar_share", "shout_share", "variety"]
#: The training rows are few and each step of a fit visits all partitions.
_TRAINING_PARTITIONS = 8


@dataclass(frozen=True)
class Settings:
    """``max_labelled`` bounds the labelled documents that a fit sees, ``max_borrowed`` those that the other view labelled.

    ``telling_words`` is how many words the text classifier looks at: those that say most about the labels.
    A label that one classifier gave the other counts ``borrowed_weight`` of a real one.
    """

    max_labelled: int = 12_000
    max_borrowed: int = 12_000
    telling_words: int = 1_000
    rounds: int = 2
    sure: float = 0.97
    borrowed_weight: float = 0.2
    threshold: float = 0.5


def _views(docs: DataFrame) -> DataFrame:
    """What the two classifiers see, from whole texts; nulls count as empty or as a value of their own."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def number_of(characters: str):
        return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))

    seen = docs.withColumns({
        "distinct_words": F.split(F.lower(text), _BETWEEN_WORDS),
        "symbol_share": number_of("#*$%&<>@^~") / size, "bar_share": number_of("|") / size, "shout_share": number_of("A-Z!") / size,
        "page_source": F.coalesce(F.col("source"), F.lit("?")), "page_lang": F.coalesce(F.col("lang"), F.lit("?")),
        "page_size": F.log1p(F.greatest(F.coalesce("n_chars", F.length(text)), F.lit(0)).cast("double")),
        "line_size": F.log1p(size / (number_of(r"\n") + 1)),
    }).withColumn("words", F.size("distinct_words")).withColumn("distinct_words", F.array_distinct("distinct_words"))
    seen = seen.withColumn("variety", F.size("distinct_words") / F.col("words"))
    words = HashingTF(inputCol="distinct_words", outputCol="held_words", numFeatures=1 << 15, binary=True)
    page = FeatureHasher(inputCols=["page_source", "page_lang", "page_size", "line_size"], outputCol="page_features", numFeatures=4096)
    return page.transform(words.transform(seen))


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of doc_id."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))


def features(docs: DataFrame, words: PipelineModel) -> DataFrame:
    """``doc_id`` and what either classifier looks at, for every row of ``docs``."""
    return words.transform(_views(docs)).select("doc_id", "text_features", "page_features")


@dataclass
class CoTrained:
    text: LogisticRegressionModel
    page: LogisticRegressionModel
    combined: PipelineModel

    def score(self, seen: DataFrame) -> DataFrame:
        """``doc_id``, ``text_probability``, ``page_probability`` and ``probability`` that a document is good.

        ``seen`` holds documents' features, as ``features`` makes them.
        """
        both = self.page.transform(self.text.transform(seen))
        chances = [F.get(vector_to_array(c), F.lit(1)).alias(c) for c in ("text_probability", "page_probability", "probability")]
        return self.combined.transform(both).select("doc_id", *chances)


def _classifier(view: str) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=f"{view}_features", labelCol="good", weightCol="weight", rawPredictionCol=f"{view}_raw",
        probabilityCol=f"{view}_probability", predictionCol=f"{view}_prediction", regParam=0.01, maxIter=25,
    )


def fit(docs: DataFrame, labels: DataFrame, settings: Settings) -> tuple[CoTrained, DataFrame]:
    """Learn what is good: ``quality`` 1 and ``toxic`` 0 in ``labels``; labels of other documents are left out.

    A quarter of the labels is kept back for calibration, unless that leaves good or bad documents on one side only: then all
    labels serve both. Returns the classifiers and the stored features of all ``docs``.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double").alias("good")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = _sample(known, settings.max_labelled).select("doc_id", good)
    views = _views(docs.join(F.broadcast(sampled), "doc_id"))  # bounded by the settings
    rows = stored(views.select("doc_id", "good", "held_words", *_MEASURES, "page_features").repartition(_TRAINING_PARTITIONS), "co_training")
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit("kept back")), F.lit(4)) == 0
    taught_by, checked_by = ~kept_back, kept_back
    if rows.select("good", kept_back).distinct().count() < 4:
        taught_by = checked_by = F.lit(True)
    telling = UnivariateFeatureSelector(featuresCol="held_words", labelCol="good", outputCol="telling_words", selectionMode="numTopFeatures")
    telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(settings.telling_words)
    words = Pipeline(stages=[
        telling, VectorAssembler(inputCols=["telling_words", *_MEASURES], outputCol="text_features"),
    ]).fit(rows.where(taught_by))
    labelled = words.transform(rows).select("doc_id", "good", F.lit(1.0).alias("weight"), "text_features", "page_features")
    seen = stored(features(docs, words), "co_training")
    taught = {view: labelled.where(taught_by) for view in ("text", "page")}

    def learn(view: str):
        return _classifier(view).fit(taught[view])

    def judge_unlabelled(text: LogisticRegressionModel, page: LogisticRegressionModel) -> DataFrame:
        """Both views' chances for all documents without a label of which at least one view is sure."""
        chances = [F.get(vector_to_array(f"{view}_probability"), F.lit(1)).alias(view) for view in ("text", "page")]
        judged = page.transform(text.transform(seen)).select("doc_id", *chances)
        return checkpointed(judged.where(sure("text") | sure("page")).join(known, "doc_id", "left_anti"))

    def sure(teacher: str) -> Column:
        return (F.col(teacher) >= settings.sure) | (F.col(teacher) <= 1 - settings.sure)

    def lessons(judged: DataFrame, teacher: str) -> DataFrame:
        """The real labels, and those that ``teacher`` is sure of."""
        borrowed = _sample(judged.where(sure(teacher)), settings.max_borrowed).select("doc_id", F.round(teacher).alias("good"))
        borrowed = seen.join(F.broadcast(borrowed), "doc_id").withColumn("weight", F.lit(settings.borrowed_weight))  # bounded by the settings
        return labelled.where(taught_by).unionByName(borrowed.coalesce(_TRAINING_PARTITIONS)).persist(StorageLevel.MEMORY_AND_DISK)

    with ThreadPoolExecutor(2) as both:
        text, page = both.map(learn, ("text", "page"))
        for _ in range(settings.rounds):
            judged = judge_unlabelled(text, page)
            taught = {"text": lessons(judged, "page"), "page": lessons(judged, "text")}
            text, page = both.map(learn, ("text", "page"))
            for rows_taught in taught.values():
                rows_taught.unpersist()
    combined = Pipeline(stages=[
        VectorAssembler(inputCols=["text_raw", "page_raw"], outputCol="views"),
        LogisticRegression(featuresCol="views", labelCol="good", probabilityCol="probability", regParam=0.001),
    ]).fit(page.transform(text.transform(labelled.where(checked_by))))
    return CoTrained(text, page, combined), seen


def classify(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score every document and say whether to keep it.

    ``docs`` needs doc_id, text, lang, source and n_chars, ``labels`` doc_id, quality and toxic; other
    columns are ignored. Returns one row per input row: doc_id, text_probability, page_probability,
    probability and kept. Nulls and empty texts are scored like others. Where the labels don't hold
    both good and bad documents there is nothing to learn: probabilities are null, and all are kept.
    """
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars")
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    known = rows.select("doc_id").join(labels.where("quality is not null").select("doc_id", good.alias("good")), "doc_id")
    if known.select("good").distinct().count() < 2:
        nothing = F.lit(None).cast("double")
        return rows.select(
            "doc_id", nothing.alias("text_probability"), nothing.alias("page_probability"), nothing.alias("probability"), F.lit(True).alias("kept")
        )
    model, seen = fit(rows, labels, settings)
    return model.score(seen).withColumn("kept", F.col("probability") >= settings.threshold)


def keep_good(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``docs`` without the documents that ``classify`` rejects; rows without a doc_id stay."""
    rejected = checkpointed(classify(docs, labels, settings).where("not kept").select("doc_id").distinct())
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
