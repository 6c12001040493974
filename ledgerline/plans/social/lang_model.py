"""Predict a tweet's language from its text with character n-grams.

Mentions and hashtags are removed (they are shared across languages), the
rest is split into characters, 1- to 3-character n-grams are hashed into a
fixed-size vector, and a multinomial naive Bayes model is fitted: one pass
over the training rows, distributed by Spark ML, deterministic for a given
input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def labelled_tweets(raw: DataFrame) -> DataFrame:
    return (raw.where(F.col("id_str").isNotNull() & F.col("text").isNotNull()
                      & F.col("lang").isNotNull() & (F.col("lang") != "und"))
            .select(F.col("id_str").alias("tweet_id"), "text", "lang"))


def held_out(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test): the test tenth is every record whose id ends in 0."""
    is_test = F.col("tweet_id").endswith("0")
    return labelled.where(~is_test), labelled.where(is_test)


def language_pipeline(smoothing: float = 0.1) -> Pipeline:
    chars = SQLTransformer(statement=(
        "SELECT *, split(lower(regexp_replace(text, '[@#][^\\\\s]+', ' ')), '') AS chars FROM __THIS__"))
    grams = [NGram(n=n, inputCol="chars", outputCol=f"g{n}") for n in (1, 2, 3)]
    merge = SQLTransformer(statement="SELECT *, concat(g1, g2, g3) AS grams FROM __THIS__")
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES)
    label = StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc")
    nb = NaiveBayes(modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[chars, *grams, merge, tf, label, nb])


def tweet_lang_model(raw: DataFrame) -> DataFrame:
    """Fit on the training records; one prediction per held-out record."""
    train, test = held_out(labelled_tweets(raw))
    model = language_pipeline().fit(train)
    labels = model.stages[-2].labels
    to_lang = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels)
    scored = to_lang.transform(model.transform(test))
    return scored.select("tweet_id", "lang", "predicted_lang")
