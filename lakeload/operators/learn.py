"""Models trained and applied with Spark MLlib: product category from its name, and the risk that
a pending order gets cancelled. Training and scoring are distributed; only model coefficients
live on the driver."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.text import strip


# Words plus the name's last word and last two words, which name the kind of product.
_TERMS = """
SELECT *, concat(
    __words,
    CASE WHEN size(__words) > 0 THEN array(concat('last:', __words[size(__words) - 1])) ELSE array() END,
    CASE WHEN size(__words) > 1
         THEN array(concat('last2:', __words[size(__words) - 2], ' ', __words[size(__words) - 1]))
         ELSE array() END
) AS __terms FROM __THIS__
"""


def name_category_model(text: str, label: str, smoothing: float = 0.5) -> Pipeline:
    """A text classifier: lower-cased words, and the last word and word pair of the name, as
    hashed counts (65,536 buckets, plenty for product-name vocabularies and a model of a few MB
    per class set) weighted by IDF, with a multinomial naive Bayes over them. Case and padding of
    the text do not matter."""
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, lower({text}) AS __text FROM __THIS__"),
            RegexTokenizer(inputCol="__text", outputCol="__words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            SQLTransformer(statement=_TERMS),
            HashingTF(inputCol="__terms", outputCol="__tf", numFeatures=1 << 16),
            IDF(inputCol="__tf", outputCol="__features"),
            StringIndexer(inputCol=label, outputCol="__label", handleInvalid="error"),
            NaiveBayes(featuresCol="__features", labelCol="__label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def predict_category(train: DataFrame, score: DataFrame, text: str, label: str, out: str) -> DataFrame:
    """Fit on ``train`` (``text`` -> ``label``), predict ``out`` for every row of ``score``."""
    model = name_category_model(text, label).fit(train.withColumn(text, strip(F.col(text))))
    indexer = model.stages[-2]
    scored = model.transform(score.withColumn(text, strip(F.col(text))))
    back = IndexToString(inputCol="prediction", outputCol="__pred_label", labels=indexer.labels)
    return back.transform(scored).withColumn(out, F.col("__pred_label"))


ORDER_FEATURES = ("hour", "weekday", "no_address", "unknown_address", "lines", "units", "log_total", "total_missing", "distinct_products")


def cancel_model() -> Pipeline:
    """Logistic regression over order-time features, with hour and weekday one-hot encoded."""
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["__hour_v", "__weekday_v"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["__hour_v", "__weekday_v", "no_address", "unknown_address", "lines", "units", "log_total", "total_missing", "distinct_products"],
                outputCol="__features",
                handleInvalid="keep",
            ),
            LogisticRegression(featuresCol="__features", labelCol="label", maxIter=50, regParam=0.01, elasticNetParam=0.0),
        ]
    )


def probability_of_positive(df: DataFrame, out: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return df.withColumn(out, vector_to_array("probability")[1].cast(T.DoubleType()))
