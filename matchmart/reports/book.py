"""Run multiple reports as a single job."""

from __future__ import annotations

import inspect
import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchmart.model import Model
from matchmart.operators.rows import union_all
from matchmart.reports import editions, finals, matches, teams
from matchmart.session import map_concurrently
from matchmart.sources.tables import replace_table, table_path

REPORTS = {
    f"report_{report.__name__}": report
    for report in (
        teams.top_scorers,
        teams.underdog_winners,
        teams.best_debuts,
        teams.most_conceded,
        teams.scoring_editions,
        teams.away_wins,
        teams.group_stage_wins,
        teams.rivalries,
        finals.unbeaten_finalists,
        finals.finalists_without_title,
        editions.edition_goals,
        editions.draw_rate,
        editions.lowest_attendance,
        matches.top_attendance,
        matches.biggest_home_wins,
    )
}
CONTENTS_TABLE = "contents"

# Maps each shared base table to the reports that depend on it.
_REPORTS_BY_BASE_TABLE = {
    teams.team_editions: (
        teams.underdog_winners,
        teams.best_debuts,
        teams.most_conceded,
        teams.scoring_editions,
    ),
    finals.final_appearances: (
        finals.unbeaten_finalists,
        finals.finalists_without_title,
    ),
    editions.edition_scores: (editions.edition_goals, editions.draw_rate),
}

ReportSelection = Sequence[str] | Mapping[str, Mapping[str, Any]]


def _resolve_parameters(selection: ReportSelection | None) -> dict[str, dict[str, Any]]:
    """Return each selected report's parameters, including defaults. Fail fast on unknown names."""
    if not isinstance(selection, Mapping):
        selection = dict.fromkeys(REPORTS if selection is None else selection, {})
    unknown_reports = sorted(selection.keys() - REPORTS.keys())
    if unknown_reports or not selection:
        raise ValueError(
            f"Choose one or more of {sorted(REPORTS)}, not {unknown_reports}"
        )

    report_params = {}
    for name, overrides in selection.items():
        bound_args = inspect.signature(REPORTS[name]).bind_partial(**overrides)
        bound_args.apply_defaults()
        report_params[name] = bound_args.arguments
    return report_params


def _get_shared_tables(
    model: Model, report_params: Mapping[str, Mapping[str, Any]]
) -> Iterator[DataFrame]:
    """Yield the base tables that multiple selected reports use with the same parameters."""
    for build_table, reports in _REPORTS_BY_BASE_TABLE.items():
        _, *param_names = inspect.signature(build_table).parameters
        param_sets = (
            params for name, params in report_params.items() if REPORTS[name] in reports
        )
        usage_counts = Counter(
            tuple(params[name] for name in param_names) for params in param_sets
        )
        yield from (
            build_table(model, *args)
            for args, count in usage_counts.items()
            if count > 1
        )


def publish_reports(
    model: Model, output_dir: str, reports: ReportSelection | None = None
) -> DataFrame:
    """Write each report to its own table, then write and return the table of contents.

    ``reports`` lists names, or maps names to parameters. By default all fifteen are run.
    """
    report_params = _resolve_parameters(reports)

    def publish_report(name: str) -> DataFrame:
        report = REPORTS[name]
        params = report_params[name]
        return replace_table(report(model, **params), table_path(output_dir, name)).agg(
            lit(name).alias("report_name"),
            lit(inspect.getdoc(report).splitlines()[0]).alias("question"),
            lit(json.dumps(params)).alias("parameters"),
            F.count("*").alias("row_count"),
        )

    # Cache the shared base tables. Spark reuses a cached plan in every report built on it.
    shared_tables = list(_get_shared_tables(model, report_params))
    try:
        for table in shared_tables:
            table.persist().count()
        entries = map_concurrently(
            model.matches.sparkSession, publish_report, report_params
        )
    finally:
        for table in shared_tables:
            table.unpersist()
    return replace_table(
        union_all(entries.values()), table_path(output_dir, CONTENTS_TABLE)
    )
