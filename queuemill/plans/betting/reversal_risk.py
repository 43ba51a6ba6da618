"""Predict settlement reversals so that the highest-risk settlements can be reviewed manually."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from queuemill.functions.bets import PLACED, REVERSED, SETTLED, extract_bet_id
from queuemill.plans.events import HISTORY_END
from queuemill.sources.folders import Folder, materialize, work_folder
from queuemill.sources.outputs import write_version
from queuemill.sources.tables import read_table

_FEATURE_COLUMNS = ("source", "producttype", "paid_out", "log_payout", "log_stake")
_NUM_HASHED_FEATURES = 4096


def build_settled_bet_features(events: DataFrame) -> DataFrame:
    """Return one row per settled bet with its stake and first-settlement features and its label."""
    event_type = col("type")
    amount = col("Transaction.BaseAmount")
    settlement = struct("received_at", "source", "producttype", amount.alias("payout"))
    bets = (
        events.filter(event_type.isin(PLACED, SETTLED, REVERSED))
        .groupBy(extract_bet_id("id").alias("bet"))
        .agg(
            F.min(when(event_type == SETTLED, settlement)).alias("first"),
            F.max(when(event_type == PLACED, amount)).alias("stake"),
            bool_or(event_type == REVERSED).alias("was_reversed"),
        )
    )
    return bets.dropna(subset=["bet", "first"]).selectExpr(
        "bet",
        "was_reversed",
        "first.received_at",
        "first.source",
        "first.producttype",
        "IF(first.payout > 0, 1D, 0D) AS paid_out",
        "log1p(greatest(first.payout, 0)) AS log_payout",
        "log1p(greatest(stake, 0)) AS log_stake",
    )


def train_model(bets: DataFrame, folder: Folder) -> Folder:
    """Fit a logistic regression, save it as the folder's next version and return that version.

    Feature hashing keeps the model size fixed and handles unseen sources and product types.
    """
    examples = bets.select(
        *_FEATURE_COLUMNS, col("was_reversed").cast("double").alias("label")
    )
    # Add-one smoothing: one featureless example per label keeps the model well defined when the
    # training data is empty or contains no reversals.
    prior = bets.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(id AS DOUBLE) AS label"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(regParam=0.005, maxIter=25, tol=1e-4)
    model = Pipeline(stages=[hasher, regression]).fit(
        examples.unionByName(prior, allowMissingColumns=True)
    )
    return write_version(folder, model.save)


def score_bets(bets: DataFrame, model_folder: Folder) -> DataFrame:
    """Return each bet with the reversal probability predicted by the saved model."""
    scored = PipelineModel.load(model_folder.path).transform(bets)
    return scored.select(
        "bet", "was_reversed", vector_to_array("probability")[1].alias("score")
    )


def predict_reversals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    history_end: datetime.datetime = HISTORY_END,
) -> DataFrame:
    """Train a reversal model on bets settled before ``history_end`` and score the later ones."""
    bets = materialize(
        build_settled_bet_features(read_table(spark, data_dir, "bet_events"))
    )
    is_training = col("received_at") < history_end
    model_folder = train_model(
        bets.filter(is_training), work_folder(spark, work_dir) / "model"
    )
    return score_bets(bets.filter(~is_training), model_folder)
