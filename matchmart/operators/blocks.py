"""Block partitioning: run several operations on wide rows with one shuffle and bounded task size.

Rows are partitioned once, by blocks of consecutive ids. Data needed from another table is shuffled
once per block, however many of the block's rows reference it. A block holds at most
``2**BLOCK_BITS`` ids. With sparse ids it holds only one, so lookups are effectively per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    get,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from matchmart.operators.lookup import (
    PIECE,
    HotKeys,
    LargeLookup,
    find_hot_keys,
    fits_broadcast,
    join_lookups,
    add_salt,
)
from matchmart.operators.rows import first_per_key, union_all
from matchmart.session import fits_in_one_task, task_count

BLOCK = "_block"
BLOCK_BITS = 10
# Spark searches arrays linearly, so long per-block arrays are split into this many hash slots.
SLOTS = 31
# The columns that identify a referenced dimension row: the table's index and the row's key.
_TARGET_COLUMNS = ["table", "key"]


def _slot_index(key: Column | str) -> Column:
    return pmod(key, lit(SLOTS)).cast("int")


def _split_into_slots(items: Column, slot_fn: Callable[[Column], Column]) -> Column:
    slots = sequence(lit(0), lit(SLOTS - 1))
    by_slot = transform(
        slots, lambda slot: F.filter(items, lambda item: slot_fn(item) == slot)
    )
    return when(size(items) > SLOTS, by_slot).otherwise(array(items))


def _get_slot_for_key(slots_col: str, key: str) -> Column:
    return get(slots_col, _slot_index(key) % size(slots_col))


def _unzip_slot_entries(entries: Column) -> Column:
    """Split entries into slots of parallel ``keys`` and ``values`` arrays, sorted descending."""
    slots = _split_into_slots(entries, lambda entry: entry["slot"])
    return transform(
        transform(slots, lambda slot: sort_array(slot, asc=False)),
        lambda slot: struct(slot["key"].alias("keys"), slot["value"].alias("values")),
    )


def needs_block_join(*tables: DataFrame) -> bool:
    """Return whether the tables are too large to broadcast once per role.

    The broadcast threshold alone is not enough: it applies to the compressed size of one table,
    not to the hash tables built from it.
    """
    return not (all(map(fits_broadcast, tables)) and fits_in_one_task(tables))


class RolePlayingDimension(NamedTuple):
    """A dimension table whose first column is an integer ``key``, and the foreign keys to it."""

    table: DataFrame
    columns: Sequence[str]


def _explode_role_references(
    df: DataFrame, dimensions: Sequence[RolePlayingDimension], extra_col: Column | str
) -> DataFrame:
    """Return one row of ``extra_col``, ``table`` and ``key`` per non-null foreign key."""
    references = (
        struct(lit(index).alias("table"), col(column).alias("key"))
        for index, dim in enumerate(dimensions)
        for column in dim.columns
    )
    return df.select(extra_col, inline(array(*references))).filter(isnotnull("key"))


@dataclass(frozen=True)
class BlockPartitioner:
    """Partitions rows by blocks of an integer id, adding a ``BLOCK`` column."""

    id_column: str
    tasks: int

    @classmethod
    def sized_for(cls, id_column: str, *tables: DataFrame) -> BlockPartitioner:
        return cls(id_column, max(map(task_count, tables)))

    @property
    def _block(self) -> Column:
        return coalesce(shiftright(self.id_column, BLOCK_BITS), lit(0)).alias(BLOCK)

    def deal(self, df: DataFrame) -> DataFrame:
        return df.select("*", self._block).repartition(self.tasks, BLOCK)

    def find_hot(
        self, df: DataFrame, dimensions: Sequence[RolePlayingDimension]
    ) -> list[HotKeys]:
        """Find the hot keys for :meth:`deal_firsts` and :meth:`lookup_by_role` in one pass.

        A row's id is counted once per non-null foreign key.
        """
        return find_hot_keys(
            _explode_role_references(df, dimensions, self.id_column),
            [[self.id_column], _TARGET_COLUMNS],
        )

    def deal_firsts(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Partition by block and keep the first row per id, deduplicating hot ids beforehand."""
        key = [self.id_column]
        if hot_keys is None:
            [hot_keys] = find_hot_keys(df, [key])
        if hot_keys.pieces:
            deduplicated = first_per_key(df.filter(hot_keys.is_hot()), key, order)
            df = df.filter(~hot_keys.is_hot()).unionByName(deduplicated)
        return first_per_key(self.deal(df), [BLOCK, *key], order)

    def without(self, partitioned: DataFrame, existing: DataFrame) -> DataFrame:
        """Anti join block-partitioned rows against ``existing`` on the id column."""
        ids = _split_into_slots(collect_set(self.id_column), _slot_index).alias(
            "_present"
        )
        ids_by_block = (
            self.deal(existing.select(self.id_column)).groupBy(BLOCK).agg(ids)
        )
        candidates = _get_slot_for_key("_present", self.id_column)
        is_present = array_contains(candidates, col(self.id_column)).eqNullSafe(True)
        return (
            partitioned.join(ids_by_block, BLOCK, "left")
            .filter(~is_present)
            .drop("_present")
        )

    def pair(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Full outer join two block-partitioned DataFrames on the id column.

        ``left_df`` must have unique, non-null ids. Each side has one value column, which must come
        last and be non-null.
        """
        left = left_df.columns[-1]
        right = right_df.columns[-1]
        window = Window.partitionBy(BLOCK, self.id_column).orderBy(isnull(left))
        running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            left_df.unionByName(right_df, allowMissingColumns=True)
            .withColumns(
                {left: first(left).over(running), "_next": lead(BLOCK).over(window)}
            )
            .filter(isnotnull(right) | isnull("_next"))
            .select(self.id_column, left, right)
        )

    def lookup_by_role(
        self,
        partitioned: DataFrame,
        dimensions: Sequence[RolePlayingDimension],
        source: DataFrame,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Replace each foreign key with a struct of dimension attributes, or null if unmatched.

        All dimensions must have the same columns. For duplicate keys, the greatest row is used.
        The keys to look up are read from ``source``: the rows before partitioning, or a superset.
        Unless ``hot_keys`` is given, ``source`` is scanned again to detect skew.

        ``partitioned`` can also be passed as ``source``. That saves a shuffle if it comes from
        :meth:`deal_firsts` ordered by all its columns: Spark then cannot prune any column, so it
        reuses the exchange.
        """
        table_indexes = {
            column: index
            for index, dim in enumerate(dimensions)
            for column in dim.columns
        }
        refs = _explode_role_references(
            source, dimensions, BLOCK if source is partitioned else self._block
        )
        distinct_refs = refs.distinct()
        members = union_all(
            dim.table.withColumn("table", lit(index))
            for index, dim in enumerate(dimensions)
        )
        if hot_keys is None:
            joined = join_lookups(
                distinct_refs, [LargeLookup(members, _TARGET_COLUMNS)], like=refs
            )
        elif hot_keys.pieces:
            salted_lookup = LargeLookup(
                hot_keys.copy(members), [*_TARGET_COLUMNS, PIECE]
            )
            joined = salted_lookup.join_to(hot_keys.deal(add_salt(distinct_refs)))
        else:
            joined = LargeLookup(members, _TARGET_COLUMNS).join_to(distinct_refs)

        attributes = struct(*dimensions[0].table.columns[1:])
        entry = struct(
            "key", attributes.alias("value"), _slot_index("key").alias("slot")
        )
        lists = {
            f"_list{index}": collect_list(when(col("table") == index, entry))
            for index in range(len(dimensions))
        }
        per_block = joined.repartition(self.tasks, BLOCK).groupBy(BLOCK)
        lookup_df = per_block.agg(
            *(_unzip_slot_entries(lists[name]).alias(name) for name in lists)
        )

        def lookup_value(column: str, index: int) -> Column:
            slot = _get_slot_for_key(f"_list{index}", column)
            position = array_position(slot["keys"], col(column)).cast("int")
            return get(slot["values"], position - 1)

        values = {
            column: lookup_value(column, index)
            for column, index in table_indexes.items()
        }
        return (
            partitioned.join(lookup_df, BLOCK, "left").withColumns(values).drop(*lists)
        )
