"""Logistic regression pipelines with built-in feature preparation."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.functions.scores import SCORE_DECIMAL_PLACES
from churnledger.operators.series import create_literal_df, union_by_name
from churnledger.sources.workspace import new_intermediate_path

L2_PENALTY = 0.001


def train(
    examples: DataFrame, features: Mapping[str, str], path: str | None = None
) -> PipelineModel:
    """Fit on rows with a 0/1 `label` and a `weight`. Features are SQL expressions; nulls become 0.

    A pseudo-observation of weight 0.5 per class is added as a prior, which keeps the
    coefficients finite when the training set is empty or has only one class.

    The model is saved to `path`, or an intermediate path, and the reloaded copy is returned. A
    freshly fitted model references the session and cannot always be serialized to executors.
    """
    exprs = [
        f"coalesce(CAST({sql} AS DOUBLE), 0) AS {name}"
        for name, sql in features.items()
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=L2_PENALTY, family="binomial", tol=1e-5
        ),
    ]
    prior = create_literal_df(
        examples.sparkSession, [(0, 0.5), (1, 0.5)], "label int, weight double"
    )
    path = path or new_intermediate_path(examples.sparkSession)
    Pipeline(stages=stages).fit(union_by_name([examples, prior])).save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted positive-class probability as `output_col`."""
    probability = F.round(
        vector_to_array(F.col("probability"))[1], SCORE_DECIMAL_PLACES
    )
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def add_features(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add one column per model feature."""
    return model.stages[0].transform(df)


def weights(model: PipelineModel) -> dict[str, float]:
    """Return each feature's coefficient, in log-odds per unit."""
    _, assembler, regression = model.stages
    return dict(
        zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    )
