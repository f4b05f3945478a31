"""Full rebuild of the model from a raw export."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchmart.load.dimensions import find_conflicting_teams
from matchmart.load.facts import match_facts
from matchmart.load.normalize import normalize
from matchmart.model import Model
from matchmart.quality.integrity import row_counts, validate_constraints
from matchmart.scratch import cached, scratch_dir, scratch_scope
from matchmart.sources.store import (
    recover_run_dimensions,
    stage_matches,
    read_staged_matches,
    write_dimensions,
    write_matches,
)
from matchmart.sources.tables import read_raw, replace_table, table_path

CONFLICTS_TABLE = "team_initials_conflicts"

log = logging.getLogger(__name__)


def _log_progress(step: str) -> None:
    log.info("Rebuild: wrote the %s", step)


def rebuild_model(
    raw: DataFrame,
    folder: str,
    *,
    strict: bool = False,
    run_id: str | None = None,
    progress: Callable[[str], None] = _log_progress,
) -> Model:
    """Overwrite the model in ``folder`` with one built from an export, and return it.

    The new model is validated before anything is written, so a rejected load leaves the old one
    untouched. Teams with conflicting initials are written to a separate table. An interrupted
    write leaves the folder marked as incomplete, and rerunning the rebuild repairs it. A retry
    with the same ``run_id`` is assumed to use the same export, and reuses the dimensions already
    written and the matches that were validated with them.

    ``progress`` is called with ``"dimensions"`` and ``"matches"`` after each has been written.
    """
    spark = raw.sparkSession
    with scratch_scope(spark, keep_on_failure=False):
        if dimensions := recover_run_dimensions(spark, folder, run_id):
            if (matches := read_staged_matches(spark, folder)) is None:
                matches = match_facts(raw, dimensions)
            written_model = write_matches(matches, folder)
        else:
            model = normalize(raw, strict=strict)
            # The inner scope preserves the staged matches on failure.
            with cached(model.matches), scratch_scope(spark):
                validate_constraints(model)
                staged = (
                    None if run_id is None else stage_matches(model.matches, folder)
                )
                replace_table(
                    find_conflicting_teams(model.teams),
                    table_path(folder, CONFLICTS_TABLE),
                )
                write_dimensions(model, folder, run_id, staged)
                progress("dimensions")
                written_model = write_matches(model.matches, folder)
    progress("matches")
    return written_model


def rebuild_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all seven tables from the raw export and return their row counts."""
    folder = output_dir or scratch_dir(spark, "model")
    model = rebuild_model(
        read_raw(spark, data_dir), folder, strict=strict, run_id=run_id
    )
    return row_counts(model)
