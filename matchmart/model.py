"""The star schema: one fact table of matches and six dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from matchmart.schema import (
    CITIES,
    EDITIONS,
    MATCHES,
    OFFICIALS,
    STADIUMS,
    STAGES,
    TEAMS,
    Table,
)


class Model:
    """The seven tables as DataFrames, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Model:
        """Create a model from existing DataFrames."""
        return cls(dict(tables).__getitem__)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def matches(self) -> DataFrame:
        return self[MATCHES]

    @property
    def editions(self) -> DataFrame:
        return self[EDITIONS]

    @property
    def stages(self) -> DataFrame:
        return self[STAGES]

    @property
    def cities(self) -> DataFrame:
        return self[CITIES]

    @property
    def stadiums(self) -> DataFrame:
        return self[STADIUMS]

    @property
    def teams(self) -> DataFrame:
        return self[TEAMS]

    @property
    def officials(self) -> DataFrame:
        return self[OFFICIALS]
