"""Train a sensitive-column classifier on feeds that already have rules."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.column_traits import NOT_SENSITIVE, NUM_FEATURE_BUCKETS
from cloakroom.session import local_table
from cloakroom.storage import AnyPath


def train_column_classifier(column_features: DataFrame, path: AnyPath) -> PipelineModel:
    """Fit and save a model on ``extract_column_features`` output; its ``transform`` adds a ``predicted`` label."""
    # Add one example with no features so the "not sensitive" class exists regardless of the training data.
    negative_examples = [{"label": NOT_SENSITIVE, "traits": []}]
    training_df = column_features.filter(F.size("traits") > 0).select("label", "traits")
    training_df = training_df.unionByName(
        local_table(
            column_features.sparkSession,
            negative_examples,
            "label string, traits array<int>",
        )
    )
    label_indexer = StringIndexer(inputCol="label", outputCol="label_no").fit(
        training_df
    )
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_FEATURE_BUCKETS
        ),
        LogisticRegression(labelCol="label_no", regParam=0.001, maxIter=15),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    Pipeline(stages=stages).fit(label_indexer.transform(training_df)).save(str(path))
    # Reload the model: a freshly fitted binary classifier references the session, which can break task serialization.
    return PipelineModel.load(str(path))
