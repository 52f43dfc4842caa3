"""Logistic regression model of the batting team's win probability given the game situation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import games
from pressbox.functions.games import BOTTOM
from pressbox.models import holdout
from pressbox.reports.innings import SITUATION_COLUMNS, decided_situations
from pressbox.schemas import TableSpec
from pressbox.sources.tables import Table

USUAL_INNINGS = 9

# L2 regularization strength, expressed as a roughly equivalent number of training examples.
PRIOR_STRENGTH = 10.0

_WEIGHTS = TableSpec(
    "weights", {"feature": "string", "weight": "double"}, key=("feature",)
)


def features() -> dict[str, Column]:
    """Return the feature expressions by name.

    The lead is scaled by the square root of the half-innings remaining, because the standard
    deviation of future runs grows at that rate.
    """
    half = F.col("half")
    lead = F.col("battingteam_score_diff")
    scheduled_innings = F.coalesce("scheduledinnings", F.lit(USUAL_INNINGS)).cast(
        "double"
    )
    innings_remaining = F.greatest(scheduled_innings - F.col("inning"), F.lit(0.0))
    scale = F.sqrt(2 * innings_remaining + 2 - half)
    is_last_half_inning = (half == BOTTOM) & (innings_remaining == 0)
    return {
        "scaled_lead": lead / scale,
        "extra_turn": half / scale,
        "is_home": 2.0 * half - 1,
        "leads_at_last_turn": (is_last_half_inning & (lead > 0)).cast("double"),
    }


@dataclass(frozen=True)
class WinProbabilityModel:
    """Logistic regression weights by feature name. A model with no weights always predicts 0.5."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, situation_counts: DataFrame) -> WinProbabilityModel:
        """Fit on aggregated situations, with `won` as the label and `count` as the sample weight."""
        num_examples = situation_counts.agg(F.sum("count")).first()[0]
        if not num_examples:
            return cls({})
        feature_columns = features()
        training_df = situation_counts.select(
            array_to_vector(F.array(*feature_columns.values())).alias("features"),
            F.col("won").cast("double").alias("label"),
            "count",
        )
        model = GeneralizedLinearRegression(
            family="binomial",
            fitIntercept=False,
            weightCol="count",
            regParam=PRIOR_STRENGTH / num_examples,
        ).fit(training_df)
        return cls(dict(zip(feature_columns, map(float, model.coefficients))))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WinProbabilityModel:
        return cls(dict(Table(spark, folder, _WEIGHTS).read().collect()))

    def save(self, spark: SparkSession, folder: str) -> None:
        Table(spark, folder, _WEIGHTS).replace(
            _WEIGHTS.from_rows(spark, self.weights.items())
        )

    def probability(self) -> Column:
        feature_columns = features()
        log_odds = sum(
            (feature_columns[name] * w for name, w in sorted(self.weights.items())),
            F.lit(0.0),
        )
        return 1 / (1 + F.exp(-log_odds))


def train_and_test(linescore: DataFrame, game: DataFrame, output_dir: str) -> DataFrame:
    """Fit on earlier seasons, save the model and test error in `output_dir`, and predict every row.

    Examples are pre-aggregated by situation so that fitting iterates over few rows.
    """
    dated_games = game.filter(F.col("officialdate").isNotNull()).select(
        "*", games.season()
    )
    examples = decided_situations(linescore, dated_games)
    situation_counts = examples.groupBy(
        "season", *SITUATION_COLUMNS, "scheduledinnings", "won"
    ).count()
    situation_counts = scratch.materialize(situation_counts, "situations")
    is_test = holdout.is_test_season(situation_counts)
    model = WinProbabilityModel.fit(situation_counts.filter(~is_test))
    model.save(game.sparkSession, output_dir)
    probability = model.probability().alias("win_probability")
    holdout.write_error_metrics(
        situation_counts.filter(is_test), "won", probability, 0.5, output_dir
    )
    return examples.select("gamepk", "inning", "half", is_test, "won", probability)
