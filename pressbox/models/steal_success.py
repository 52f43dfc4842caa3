"""Steal success probability, modelled as an overall rate plus base and runner effects.

Each effect is a mean residual, shrunk towards zero by a pseudo-count of average attempts. Runners
and bases with little history therefore stay near the overall rate, and unseen ones get it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import baserunning
from pressbox.functions.columns import null_to_zero
from pressbox.models import holdout
from pressbox.reports.runners import dated_games
from pressbox.schemas import RUNNER_PLAY, TableSpec
from pressbox.sources.tables import Table

# Pseudo-count of average attempts added to the observed attempts of each runner and base.
PRIOR_ATTEMPTS = 20

_OVERALL = TableSpec("overall", {"rate": "double"}, key=())
_BASES = TableSpec(
    "bases", {"startbase": "string", "base_effect": "double"}, key=("startbase",)
)
_RUNNERS = TableSpec(
    "runners", {"runnerid": "bigint", "runner_effect": "double"}, key=("runnerid",)
)


@dataclass(frozen=True)
class StealModel:
    """Steal success model. Effects are joined as tables, whose size grows with the runner count."""

    rate: float
    bases: DataFrame
    runners: DataFrame

    @classmethod
    def fit(cls, attempts: DataFrame, folder: str) -> StealModel:
        """Fit on rows with `runnerid`, `startbase` and `succeeded`, and save to `folder`."""
        spark = attempts.sparkSession
        success = F.col("succeeded").cast("double")
        rate = attempts.agg(F.coalesce(F.avg(success), F.lit(0.5))).first()[0]

        def fit_effects(spec: TableSpec, df: DataFrame, expected: Column) -> DataFrame:
            effect = F.sum(success - expected) / (F.count("*") + PRIOR_ATTEMPTS)
            effects = df.groupBy(*spec.key).agg(effect).toDF(*spec.columns)
            return Table(spark, folder, spec).replace(effects)

        bases = fit_effects(_BASES, attempts, F.lit(rate))
        runners = fit_effects(
            _RUNNERS, attempts.join(bases, "startbase"), rate + F.col("base_effect")
        )
        Table(spark, folder, _OVERALL).replace(_OVERALL.from_rows(spark, [(rate,)]))
        return cls(rate, bases, runners)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> StealModel:
        overall, bases, runners = (
            Table(spark, folder, spec).read() for spec in (_OVERALL, _BASES, _RUNNERS)
        )
        return cls(overall.first().rate, bases, runners)

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add a `success_probability` column, clipped to [0, 1]."""
        probability = (
            self.rate + null_to_zero("base_effect") + null_to_zero("runner_effect")
        )
        clipped = F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0))
        return (
            attempts.join(self.bases, "startbase", "left")
            .join(self.runners, "runnerid", "left")
            .select(*attempts.columns, clipped.alias("success_probability"))
        )


def train_and_test(runner_play: DataFrame, game: DataFrame, target: str) -> DataFrame:
    """Fit on earlier seasons, save the model and test error to `target`, and score all attempts."""
    attempts = (
        runner_play.filter(baserunning.is_steal() | baserunning.is_caught_stealing())
        .join(dated_games(game), "gamepk")
        .select(
            *RUNNER_PLAY.key,
            "season",
            "startbase",
            baserunning.is_steal().alias("succeeded"),
        )
    )
    attempts = scratch.materialize(attempts, "attempts")
    is_test = holdout.is_test_season(attempts)
    model = StealModel.fit(attempts.filter(~is_test), target)
    probability = F.col("success_probability")
    test_predictions = model.predict(attempts.filter(is_test)).withColumn(
        "count", F.lit(1)
    )
    holdout.write_error_metrics(
        test_predictions, "succeeded", probability, model.rate, target
    )
    return model.predict(attempts).select(
        *RUNNER_PLAY.key, is_test, "succeeded", probability
    )
