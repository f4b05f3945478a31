"""Rating jobs that read a model directory. Keyword arguments are forwarded to the algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.ratings import network, strength
from matchmart.sources.store import open_model


def team_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into circuits (connected components), within which records are comparable."""
    return network.find_circuits(open_model(spark, data_dir))


def team_win_rank(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Score teams with PageRank, so that beating a successful team counts for more."""
    return network.compute_win_rank(open_model(spark, data_dir).matches, **parameters)


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths in the win graph, starting from the team with the most wins."""
    return network.find_win_chains(open_model(spark, data_dir).matches)


def team_margin_ratings(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Rate each team in goals per match, adjusted for opponent strength."""
    return strength.compute_margin_ratings(
        open_model(spark, data_dir).matches, **parameters
    )


def team_elo_by_edition(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Compute each team's Elo rating history by edition."""
    return strength.compute_elo_by_edition(open_model(spark, data_dir), **parameters)
