"""Extract the main text of web pages using per-host voting on container paths.

Scoring a page in isolation is unreliable: a long sidebar may outscore a short article. Pages on the
same host share templates, so each page votes for the path of its best container. A second pass then
extracts every page using its host's winning paths.

A path is outvoted if a different path leads among the pages that have text at that path. This
demotes a sidebar that appears next to most articles, but not a template, regardless of how rare it
is or how many templates the host has. An outvoted path only retains votes from pages that have no
text at the leading path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from matchmart.llm.batches import (
    balanced_batches,
    map_batches,
    build_struct_array,
    make_text_udf,
    text_or_empty,
)
from matchmart.llm.containers import PATH_SEPARATOR, Page
from matchmart.operators.lookup import join_lookup
from matchmart.scratch import materialize

# A single page is not enough to establish consensus.
MIN_VOTES = 2
_VOTE_SCHEMA = "path string, choices array<string>, layout string, keys array<string>"
_HOST_PATTERN = 8
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def _extract_host() -> Column:
    """Return the lowercase host of ``url``, or an empty string if it has none."""
    return lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))


def _compute_page_votes(htmls: pa.StringArray) -> pa.StructArray:
    pages = map(Page, htmls.to_pylist())
    list_type = pa.list_(pa.string())
    paths, choices, layouts, keys = zip(
        *(
            (page.best_path(), page.choices(), page.layout(), page.path_keys())
            for page in pages
        )
    )
    return build_struct_array(
        path=pa.array(paths, pa.string()),
        choices=pa.array(choices, list_type),
        layout=pa.array(layouts, pa.string()),
        keys=pa.array(keys, list_type),
    )


def _compute_layouts(htmls: pa.StringArray) -> pa.StringArray:
    return pa.array([Page(html).layout() for html in htmls.to_pylist()], pa.string())


def _count_votes(pages: DataFrame) -> DataFrame:
    """Count the ``votes`` for each distinct ``_VOTE_SCHEMA`` record per ``host``."""
    vote = make_text_udf(pages.sparkSession, _compute_page_votes, _VOTE_SCHEMA)(
        text_or_empty("html")
    )
    return (
        pages.filter(_extract_host() != "")
        .select(_extract_host().alias("host"), vote.alias("ballot"))
        .select("host", "ballot.*")
        .groupBy("host", "path", "choices", "layout", "keys")
        .agg(count("*").alias("votes"))
    )


def _find_leading_paths(vote_counts: DataFrame) -> DataFrame:
    """For each path ``key``, find the top-voted key (``leader``) among pages with text there."""
    top_choice = get("choices", 0).alias("chosen")
    return (
        vote_counts.select(
            "host", "path", "votes", top_choice, explode("choices").alias("key")
        )
        .groupBy("host", "key", "path", "chosen")
        .agg((-F.sum("votes")).alias("rank"))
        .groupBy("host", "key")
        .agg(F.min(struct("rank", "path", "chosen"))["chosen"].alias("leader"))
    )


def _select_winning_paths(
    vote_counts: DataFrame, leading_paths: DataFrame
) -> DataFrame:
    """Return one row per ``host`` and winning ``path``. More votes give a lower ``rank``."""
    return (
        join_lookup(
            vote_counts.withColumn("key", get("choices", 0)),
            leading_paths,
            ["host", "key"],
        )
        .filter(
            (col("leader") == col("key")) | ~array_contains("choices", col("leader"))
        )
        .groupBy("host", "path")
        .agg((-F.sum("votes")).alias("rank"))
        .filter(-col("rank") >= MIN_VOTES)
    )


def _collect_ranked_paths() -> Column:
    return sort_array(collect_list(struct("rank", "path")))["path"].alias("paths")


def find_host_paths(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with a consensus and its winning ``paths``, by descending vote count."""
    vote_counts = materialize(_count_votes(pages))
    return (
        _select_winning_paths(
            vote_counts, materialize(_find_leading_paths(vote_counts))
        )
        .groupBy("host")
        .agg(_collect_ranked_paths())
    )


def _resolve_layout_paths(
    vote_counts: DataFrame, leading_paths: DataFrame, winning_paths: DataFrame
) -> DataFrame:
    """Return the winning ``paths`` and their ``outvoted`` subset per ``host`` and ``layout``."""
    steps = split("path", PATH_SEPARATOR)
    path_key = aggregate(steps, lit(""), lambda acc, step: md5(concat(acc, step)))
    layout_keys = vote_counts.select(
        "host", "layout", explode("keys").alias("key")
    ).distinct()
    winning_paths = materialize(
        winning_paths.withColumn("key", path_key).join(
            leading_paths, ["host", "key"], "left"
        )
    )
    outvoted_paths = collect_list(when(col("leader") != col("key"), col("path")))
    matched_paths = join_lookup(layout_keys, winning_paths, ["host", "key"])
    return matched_paths.groupBy("host", "layout").agg(
        _collect_ranked_paths(), outvoted_paths.alias("outvoted")
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for htmls in balanced_batches(batch["html"]):
            pages, batch = batch[: len(htmls)], batch[len(htmls) :]
            winning_paths = (paths or () for paths in pages["paths"].to_pylist())
            outvoted_paths = (paths or () for paths in pages["outvoted"].to_pylist())
            parsed_pages = map(Page, htmls.to_pylist())
            texts, paths = zip(
                *map(Page.main_text, parsed_pages, winning_paths, outvoted_paths)
            )
            yield (
                pages.select(["page_id", "url"])
                .append_column("text", pa.array(texts, pa.string()))
                .append_column("path", pa.array(paths, pa.string()))
            )


def extract_main_text(
    pages: DataFrame, winning_paths: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and the winning ``path`` used.

    The text consists of the article's blocks, whitespace-normalised and separated by blank lines.
    ``winning_paths`` may be a stored result of :func:`find_host_paths`; by default it is computed
    from ``pages``. A page with no winning path or no host falls back to its own best container and
    gets a null ``path``.

    HTML is parsed in full regardless of length, even if malformed. Null or empty HTML yields an
    empty string. Every row votes and is extracted, including rows with null or duplicate ids. Vote
    ties go to the lexicographically first path. Other columns are ignored, and empty input produces
    empty output.
    """
    vote_counts = materialize(_count_votes(pages))
    leading_paths = materialize(_find_leading_paths(vote_counts))
    if winning_paths is None:
        winning_paths = _select_winning_paths(vote_counts, leading_paths)
    else:
        winning_paths = winning_paths.select(
            "host", posexplode("paths").alias("rank", "path")
        )
    layout_paths = materialize(
        _resolve_layout_paths(vote_counts, leading_paths, winning_paths)
    )
    layout = make_text_udf(pages.sparkSession, _compute_layouts, "string")(
        text_or_empty("html")
    )
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
        _extract_host().alias("host"),
        layout.alias("layout"),
    )
    schema = "page_id long, url string, text string, path string"
    return map_batches(
        join_lookup(keyed_pages, layout_paths, ["host", "layout"], "left"),
        _extract_text_batches,
        schema,
    )
