"""Score text quality with a factorisation machine over words and the structure of a text.

The machine learns a weight for each feature and a short vector for each, whose
inner products weigh every pair of features. Spark's implementation scores a
text in time linear in its features: the sum over all pairs is half the
difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labelled import held_out, training_sample
from starmart.sources.tables import read_table

SAMPLE_DOCUMENTS = 8_000
WORD_FEATURES = 512
PREDICTED_FROM = 0.7


def structure(text: Column, words: Column) -> dict[str, Column]:
    """Measures of a text's make-up, each from 0 to 1; ``words`` holds its lower-case words."""
    chars, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    lines = F.split(text, "\n")

    def share(marks: str) -> Column:
        left = text
        for mark in marks:
            left = F.replace(left, F.lit(mark), F.lit(""))
        return F.least(F.lit(1.0), (F.length(text) - F.length(left)) / n_words)

    return {
        "distinct_words": F.size(F.array_distinct(words)) / F.pow(n_words, F.lit(0.8)) / 2,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols": share("#*$%&"),
        "bars": share("|<>{}"),
        "shouts": share("!?"),
        "stops": share(".,;:"),
        "capitals": 1 - F.length(F.regexp_replace(text, "[A-ZÀ-ÖØ-Þ]", "")) / chars,
        "length": F.log1p(n_words) / 12,
        "word_length": F.least(F.lit(1.0), chars / n_words / 20),
    }


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` as one column ``row``, beside the features of ``text`` (null: empty)."""
    held = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    held = held.withColumn("words", F.filter(F.split(F.lower("text"), r"[ \t-\r]+"), lambda w: w != ""))
    return held.withColumns(structure(F.col("text"), F.col("words")))


def train(sample: DataFrame) -> PipelineModel | None:
    """Fit the machine to ``text`` and ``label`` (1: good) of a bounded sample.

    None where the sample does not hold both labels: there is nothing to tell apart.
    """
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    names = list(structure(F.lit(""), F.array()))
    stages = [
        HashingTF(numFeatures=WORD_FEATURES, inputCol="words", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="profile"),
        VectorAssembler(inputCols=[*names, "profile"], outputCol="features"),
        FMClassifier(factorSize=4, maxIter=80, stepSize=0.1, regParam=1e-4, initStd=0.05, seed=5, labelCol="label"),
    ]
    tasks = sample.sparkSession.sparkContext.defaultParallelism
    rows = with_features(sample.repartition(tasks)).select("words", *names, F.col("row.label").cast("double").alias("label"))
    return Pipeline(stages=stages).fit(rows)


def scored(docs: DataFrame, model: PipelineModel | None, name: str = "score") -> DataFrame:
    """``docs`` with the chance that a text is good in column ``name``, replacing one of that name.

    Without a model every text passes, with a score of 1.
    """
    if model is None:
        return docs.withColumn(name, F.lit(1.0))
    result = model.transform(with_features(docs))
    chance = vector_to_array("probability")[1]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != name]
    return result.select(*kept, chance.alias(name))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a machine trained on three quarters of the labels."""
    docs, held = read_table(spark, folder, "documents"), held_out(4, 2)
    sample = training_sample(docs, read_table(spark, folder, "labels"), "quality", held, SAMPLE_DOCUMENTS)
    result = scored(docs.select("doc_id", "text"), train(sample))
    return result.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
