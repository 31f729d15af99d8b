"""Predict support ticket priority from ticket text using logistic regression on hashed word features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.frames import cached
from tillhouse.functions.dates import timestamp_literal
from tillhouse.storage.location import Location
from tillhouse.warehouse import Warehouse

TRAIN_BEFORE = datetime(2025, 7, 1)
MODEL_PREFIX = "model-"
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# There is no minimum word frequency. A Gaussian prior with this variance shrinks the weights of uninformative words.
NUM_HASH_FEATURES = 2**18
WEIGHT_VARIANCE = 2.0


def with_data_split(
    tickets_df: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Add a ``data_split`` column. A time-based split evaluates the model on later tickets, as in production."""
    data_split = (
        F.when(F.col("priority").isNull(), "unlabelled")
        .when(F.col("created_at") < timestamp_literal(train_before), "train")
        .otherwise("test")
    )
    return tickets_df.withColumn("data_split", data_split)


def train_model(labelled_df: DataFrame) -> PipelineModel | None:
    """Train a classifier on the full subject and body of each ticket. Return None if the input is empty."""
    with cached(_with_words(labelled_df).select("priority", "words")) as train_df:
        example_count = train_df.count()
        if example_count == 0:
            return None
        reg_param = 1 / (WEIGHT_VARIANCE * example_count)
        stages = [
            StringIndexer(
                inputCol="priority", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="words",
                outputCol="present",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="present", outputCol="features"),
            LogisticRegression(
                family="multinomial",
                regParam=reg_param,
                standardization=False,
                maxIter=50,
                tol=1e-4,
            ),
        ]
        model = Pipeline(stages=stages).fit(train_df)
    # Clear the training summary: it references the SparkSession, which can't be serialized to tasks with the model.
    model.stages[-1]._java_obj.setSummary(
        labelled_df.sparkSession._jvm.scala.Option.empty()
    )
    return model


def score(model: PipelineModel | None, tickets_df: DataFrame) -> DataFrame:
    """Add ``predicted_priority`` and ``confidence`` columns. Both are null if ``model`` is None."""
    if model is None:
        return tickets_df.withColumns(
            {
                "predicted_priority": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    label_indexer, *scoring_stages = model.stages
    return (
        PipelineModel(scoring_stages)
        .transform(_with_words(tickets_df))
        .select(
            *tickets_df.columns,
            F.get(
                F.lit(list(label_indexer.labels)), F.col("prediction").cast("int")
            ).alias("predicted_priority"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
    )


def store_model(warehouse: Warehouse, model: PipelineModel) -> None:
    """Publish ``model`` as the latest version, which ``load_model`` returns."""
    model_location = _get_model_location(warehouse)
    with model_location.publishing(model_location.next_name(MODEL_PREFIX)) as staging:
        model.save(staging.path)


def load_model(warehouse: Warehouse) -> PipelineModel | None:
    """Load the latest saved model for scoring new tickets, or return None if there isn't one."""
    name = _get_model_location(warehouse).last_name(f"{MODEL_PREFIX}*")
    return (
        PipelineModel.load((_get_model_location(warehouse) / name).path)
        if name
        else None
    )


def suggest_priorities(
    warehouse: Warehouse, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on labelled tickets created before ``train_before``, save the model, and score every ticket."""
    tickets_df = with_data_split(warehouse.read("silver_support_tickets"), train_before)
    model = train_model(tickets_df.filter(F.col("data_split") == "train"))
    if model is not None:
        store_model(warehouse, model)
    return score(model, tickets_df).select(
        "ticket_id", "data_split", "priority", "predicted_priority", "confidence"
    )


def _with_words(tickets_df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "subject", "body")), F.lit(WORD_PATTERN), 0
    )
    return tickets_df.withColumn("words", words)


def _get_model_location(warehouse: Warehouse) -> Location:
    return warehouse.models / "ticket_priority"
