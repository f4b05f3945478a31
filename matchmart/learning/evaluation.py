"""Write predictions together with their evaluation metrics."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from matchmart.scratch import observe_metrics
from matchmart.sources import files
from matchmart.sources.tables import replace_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Mean error of a model and of a constant baseline on held-out matches."""

    metric: str
    matches: int
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class PredictionErrors:
    """Per-row error expressions for the model and the baseline; null for unlabelled rows."""

    metric: str
    model: Column
    baseline: Column


def _evaluation_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/{name}.evaluation.json"


def publish_predictions(
    predictions: DataFrame,
    columns: list[str],
    errors: PredictionErrors,
    output_dir: str,
    name: str,
) -> DataFrame:
    """Write the selected prediction columns and compute error metrics in the same pass.

    The evaluation is logged and saved as JSON next to the table.
    """
    observed_df, observation = observe_metrics(
        predictions,
        matches=count(errors.model),
        model=avg(errors.model),
        baseline=avg(errors.baseline),
    )
    output_df = replace_table(
        observed_df.select(*columns), table_path(output_dir, name)
    )
    evaluation = Evaluation(errors.metric, **observation.get)
    log.info("%s: %s", name, evaluation)
    report = json.dumps(asdict(evaluation))
    files.write_text(
        predictions.sparkSession, _evaluation_path(output_dir, name), report
    )
    return output_df


def read_evaluation(spark: SparkSession, output_dir: str, name: str) -> Evaluation:
    return Evaluation(
        **json.loads(files.read_text(spark, _evaluation_path(output_dir, name)))
    )
