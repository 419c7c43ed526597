"""Multinomial naive Bayes that keeps its vocabulary in a DataFrame, so it can be of any size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    lit,
    log,
    struct,
    zeroifnull,
)

from starlex.operators.joins import lookup, measure_stored
from starlex.scratch import materialize, materialize_with_metrics
from starlex.sinks.output import VersionedOutput


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes classifier for a small number of labels.

    ``priors`` is ``(label, log_prior)``. ``likelihoods`` is ``(word, log_likelihoods, uses)``, with
    one array element per label, in label order. ``uses`` is the word's count in the training data,
    which is used to detect hot join keys.
    """

    priors: DataFrame
    likelihoods: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, words: DataFrame) -> "NaiveBayes":
        """Fit the model with Laplace (add-one) smoothing.

        ``documents`` has one ``label`` per document, and ``words`` has one ``(label, word)`` row
        per occurrence.
        """
        prior = col("count") / F.sum("count").over(Window.partitionBy())
        priors = materialize(
            documents.groupBy("label")
            .count()
            .select("label", log(prior).alias("log_prior"))
        )
        labels = sorted(row.label for row in priors.collect())
        label_counts = array(*(count_if(col("label") == label) for label in labels))
        counts, metrics = materialize_with_metrics(
            words.groupBy("word").agg(
                label_counts.alias("counts"), count("*").alias("uses")
            ),
            vocabulary=count("*"),
            **{
                f"uses_{i}": zeroifnull(F.sum(col("counts")[i]))
                for i in range(len(labels))
            },
        )
        log_probs = (
            log((col("counts")[i] + 1) / (metrics[f"uses_{i}"] + metrics["vocabulary"]))
            for i in range(len(labels))
        )
        likelihoods = array(*log_probs).cast("array<double>").alias("log_likelihoods")
        return cls(priors, counts.select("word", likelihoods, "uses"))

    def save(self, model_dir: str) -> None:
        with VersionedOutput(self.priors.sparkSession, model_dir).publishing() as path:
            self.priors.write.parquet(f"{path}/priors")
            self.likelihoods.write.parquet(f"{path}/likelihoods")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NaiveBayes":
        path = VersionedOutput(spark, model_dir).path()
        return cls(
            spark.read.parquet(f"{path}/priors"),
            spark.read.parquet(f"{path}/likelihoods"),
        )

    def predict(self, documents: DataFrame, words: DataFrame, id_col: str) -> DataFrame:
        """Add the most likely label as ``predicted``, and its ``log_score``, to every document.

        ``words`` has one ``(id_col, word)`` row per occurrence. Out-of-vocabulary words are
        ignored. A model trained on no documents predicts null.
        """
        priors = sorted(self.priors.collect())
        if not priors:
            null_label = lit(None).cast(self.priors.schema["label"].dataType)
            null_score = lit(None).cast("double")
            return documents.withColumns(
                {"predicted": null_label, "log_score": null_score}
            )
        sums = array(*(F.sum(col("log_likelihoods")[i]) for i in range(len(priors))))
        likelihoods = measure_stored(self.likelihoods)
        counts = self.likelihoods.select("word", "uses")
        word_likelihoods = lookup(words, likelihoods, "word", key_counts=counts)
        doc_likelihoods = word_likelihoods.groupBy(id_col).agg(sums.alias("evidence"))
        scores = (
            struct(
                (log_prior + zeroifnull(col("evidence")[i])).alias("log_score"),
                lit(label).alias("predicted"),
            )
            for i, (label, log_prior) in enumerate(priors)
        )
        return (
            documents.join(doc_likelihoods, id_col, "left")
            .withColumn("best", array_max(array(*scores)))
            .select(*documents.columns, "best.predicted", "best.log_score")
        )
