"""Graph analysis of teams connected by matches and wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, when

from matchmart.model import Model
from matchmart.operators.graph import connected_components, page_rank, shortest_paths
from matchmart.operators.lookup import Lookup, join_lookup, join_lookups
from matchmart.operators.rows import top_k
from matchmart.scratch import materialize
from matchmart.views import exclude_self_matches, team_pair_key


def _count_head_to_head_wins(matches: DataFrame) -> DataFrame:
    """Count ``wins`` per ``winner`` and ``loser``. A draw creates an edge but adds no wins."""
    home = col("home_team_id")
    away = col("away_team_id")
    home_won = col("home_goals") > col("away_goals")
    return (
        exclude_self_matches(matches)
        .groupBy(
            when(home_won, home).otherwise(away).alias("winner"),
            when(home_won, away).otherwise(home).alias("loser"),
        )
        .agg(count_if(col("home_goals") != col("away_goals")).alias("wins"))
    )


def find_circuits(model: Model) -> DataFrame:
    """Return each team's circuit: its connected component in the match graph."""
    teams = model.teams.select("team_id")
    edges = (
        exclude_self_matches(model.matches)
        .select(*team_pair_key())
        .toDF("src", "dst")
        .distinct()
    )
    team_lookups = [
        Lookup(teams.toDF(column), column, "left_semi") for column in edges.columns
    ]
    components = connected_components(
        materialize(join_lookups(edges, team_lookups, costly=True))
    )
    team_components = materialize(
        teams.join(
            components.toDF("team_id", "component"), "team_id", "left"
        ).withColumn("component", coalesce("component", "team_id"))
    )
    circuits = team_components.groupBy("component").agg(
        F.min("team_id").alias("circuit_id"), count("*").alias("circuit_size")
    )
    return join_lookup(team_components, materialize(circuits), "component").drop(
        "component"
    )


def compute_win_rank(
    matches: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, weighted by the number of wins."""
    edges = materialize(_count_head_to_head_wins(matches).toDF("dst", "src", "weight"))
    return page_rank(edges, iterations, damping).toDF("team_id", "score")


def find_win_chains(matches: DataFrame) -> DataFrame:
    """Find the shortest path of wins from the team with the most wins to each reachable team."""
    edges = materialize(
        _count_head_to_head_wins(matches)
        .filter(col("wins") > 0)
        .toDF("src", "dst", "wins")
    )
    win_totals = edges.groupBy(col("src").alias("node")).agg(
        F.sum("wins").alias("wins")
    )
    source_node = top_k(win_totals, [desc("wins"), "node"], 1)
    return shortest_paths(edges.drop("wins"), source_node).toDF(
        "team_id", "distance", "via_team_id"
    )
