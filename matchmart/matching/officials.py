"""Entity resolution for match officials.

Spellings with the same name and country after normalising case, accents and whitespace form one
*profile*. Profiles are ranked by whether they have a country, then by mention count. Each is linked
to at most one higher-ranked profile:

* one with the same name, if the source profile has no country or the two share a colleague;
* one whose name is at edit distance 1, if the source profile is much less frequent, the two share
  a country or a colleague, and they never officiated the same match.

This avoids merging different people who share a name across countries, or two frequent officials
with similar names. There is no pairwise comparison: each profile looks up the top-ranked profile
using a candidate name and a feature as the blocking key.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    stack,
    struct,
    substring_index,
    trim,
    upper,
    when,
    xxhash64,
)

from matchmart.functions.numbers import to_integer
from matchmart.functions.text import blank_to_null, fold_spelling, is_filled
from matchmart.operators.graph import symmetrize_edges, connected_components
from matchmart.operators.keys import number_rows
from matchmart.operators.lookup import Lookup, join_lookup, join_lookups
from matchmart.operators.rows import first_per_key
from matchmart.operators.similarity import find_one_edit_pairs
from matchmart.schema import ROLES
from matchmart.scratch import materialize

# The correct spelling is assumed to be at least this many times as frequent as a misspelling.
MISSPELLING_FREQUENCY_RATIO = 2

# Matches a leading HTML tag fragment left by scraping, and any surrounding Unicode whitespace.
_NAME_CLEANUP_PATTERN = r"^(?:.*>)?[\s\p{Z}]*|[\s\p{Z}]+$"
# Feature types that two profiles can share, ordered from weakest to strongest evidence.
_NAME_ONLY, _COUNTRY, _COLLEAGUE = range(3)


def _hash_spelling(value: str) -> Column:
    """Hash a raw spelling so that the large joins use a numeric key instead of a string."""
    return when(is_filled(value), xxhash64(trim(value)))


def _extract_spellings(raw: DataFrame) -> DataFrame:
    """Return each distinct spelling that has a name, with its parsed fields and mention count."""
    name = regexp_replace(
        substring_index("written_as", "(", 1), _NAME_CLEANUP_PATTERN, ""
    )
    parsed_columns = {
        "spelling": _hash_spelling("written_as"),
        "name": name,
        "folded": fold_spelling(name),
        "country": upper(
            regexp_extract("written_as", r"\([\s\p{Z}]*([^()\s\p{Z}]*)", 1)
        ),
    }
    mention_counts = (
        raw.select(explode(array(*map(trim, ROLES))).alias("written_as"))
        .groupBy("written_as")
        .agg(count("*").alias("mentions"))
    )
    return materialize(mention_counts.withColumns(parsed_columns)).filter(
        col("folded") != ""
    )


def _build_profiles(spellings: DataFrame) -> DataFrame:
    """Build profiles with ids in rank order: those with a country first, then most mentions."""
    totals = spellings.groupBy("folded", "country").agg(
        xxhash64("folded").alias("name_id"),
        min_by("name", struct(-col("mentions"), "name")).alias("name"),
        F.sum("mentions").alias("mentions"),
        (col("country") == "").alias("stateless"),
        (-F.sum("mentions")).alias("rarity"),
    )
    return number_rows(totals, ["stateless", "rarity", "folded", "country"], "profile")


def _generate_candidate_names(profiles: DataFrame) -> DataFrame:
    """Pair each ``name_id`` with every ``candidate`` name that may refer to the same person."""
    name_counts = profiles.groupBy("folded").count()
    exact_pairs = name_counts.filter(col("count") > 1).select("folded", "folded")
    fuzzy_pairs = symmetrize_edges(
        find_one_edit_pairs(name_counts, "folded").toDF("src", "dst")
    )
    pairs = fuzzy_pairs.union(exact_pairs)
    return pairs.select(
        xxhash64("src").alias("name_id"), xxhash64("dst").alias("candidate")
    )


def _extract_profile_features(
    raw: DataFrame, spellings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per profile, feature type (``kind``) and feature value (``clue``)."""
    role_pairs = list(permutations(ROLES, 2))
    stacked = stack(
        lit(len(role_pairs)),
        *(_hash_spelling(role) for pair in role_pairs for role in pair),
    )
    colleague_pairs = raw.select(stacked.alias("spelling", "colleague")).dropna()

    profile_columns = ["profile", "name_id", "mentions", "stateless"]
    profile_lookup = join_lookup(
        spellings.select("spelling", "profile"),
        profiles.select(*profile_columns),
        "profile",
    )
    colleagues = spellings.select("spelling", "name_id").toDF("colleague", "clue")
    with_country = profiles.filter(~col("stateless"))
    return (
        join_lookups(
            colleague_pairs,
            [
                Lookup(materialize(profile_lookup), "spelling"),
                Lookup(colleagues, "colleague"),
            ],
        )
        .select(*profile_columns, lit(_COLLEAGUE).alias("kind"), "clue")
        .distinct()
        .union(
            with_country.select(*profile_columns, lit(_COUNTRY), xxhash64("country"))
        )
        .union(profiles.select(*profile_columns, lit(_NAME_ONLY), lit(0)))
    )


def _get_eligible_candidates(features: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each ``profile``'s ``candidate`` names that have a higher-ranked profile.

    This avoids a join explosion between a frequent official's many colleagues and misspellings.
    """
    profiles = features.filter(col("kind") == _NAME_ONLY).select("name_id", "profile")
    top_profiles = (
        profiles.groupBy("name_id").min("profile").toDF("candidate", "leading")
    )
    pairs = join_lookup(
        profiles, join_lookup(candidates, top_profiles, "candidate"), "name_id"
    )
    return pairs.filter(col("leading") < col("profile")).select("profile", "candidate")


def _build_variant_edges(features: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build an edge from each profile to the higher-ranked profile it is a variant of, if any."""
    targets = features.groupBy(col("name_id").alias("candidate"), "kind", "clue").agg(
        F.min("profile").alias("target"),
        min_by("mentions", "profile").alias("target_mentions"),
    )
    same_name = col("name_id") == col("candidate")
    has_evidence = col("kind") > _NAME_ONLY
    is_rare_variant = col("mentions") * MISSPELLING_FREQUENCY_RATIO <= col(
        "target_mentions"
    )
    link_condition = (same_name & col("stateless")) | (
        has_evidence & (same_name | is_rare_variant)
    )
    colleagues = features.filter(
        (col("kind") == _COLLEAGUE) & (col("clue") != col("name_id"))
    )
    cooccurrences = colleagues.select("profile", col("clue").alias("candidate"))
    scored = (
        join_lookup(
            features,
            materialize(_get_eligible_candidates(features, candidates)),
            "profile",
        )
        .join(targets, ["candidate", "kind", "clue"])
        .filter((col("target") < col("profile")) & link_condition)
        .groupBy("profile", "candidate", "target", same_name.alias("same_name"))
        .agg(F.sum("kind").alias("evidence"))
        .join(cooccurrences, ["profile", "candidate"], "left_anti")
    )
    best_links = first_per_key(
        scored, ["profile"], [desc("same_name"), desc("evidence"), "target"]
    )
    return best_links.select(col("profile").alias("src"), col("target").alias("dst"))


def _build_canonical_officials(
    raw: DataFrame, clustered: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the top-ranked profile and distinct match count for each ``group`` of spellings."""
    assignments = raw.select(
        to_integer(blank_to_null("match_id")).alias("match_id"),
        array(*map(_hash_spelling, ROLES)).alias("crew"),
    ).select("match_id", explode("crew").alias("spelling"))
    group_lookup = clustered.select("spelling", "profile", "group")
    return (
        join_lookup(assignments.dropna(subset="spelling"), group_lookup, "spelling")
        .groupBy("group")
        .agg(
            F.min("profile").alias("profile"),
            count_distinct("match_id").alias("matches"),
        )
        .join(profiles, "profile")
        .select(
            "group",
            col("profile").alias("person_id"),
            col("name").alias("person_name"),
            blank_to_null("country").alias("person_country"),
            col("matches").alias("person_matches"),
        )
    )


def resolve_identities(raw: DataFrame) -> DataFrame:
    """Map each spelling of an official to a canonical person.

    The canonical name and country come from the person's top-ranked profile. ``person_matches``
    counts distinct match ids across all their spellings. Values without a name are dropped.
    """
    spellings = _extract_spellings(raw)
    profiles = _build_profiles(spellings)
    join_keys = ["folded", "country"]
    profile_lookup = profiles.select(*join_keys, "profile", "name_id")
    spellings = materialize(
        join_lookup(spellings, profile_lookup, join_keys).drop("name", *join_keys)
    )

    candidates = materialize(_generate_candidate_names(profiles))
    ambiguous_profiles = profiles.join(candidates, "name_id", "left_semi")
    features = materialize(
        _extract_profile_features(raw, spellings, ambiguous_profiles)
    )
    components = connected_components(
        materialize(_build_variant_edges(features, candidates))
    )
    clustered = materialize(
        join_lookup(
            spellings, components.toDF("profile", "group"), "profile", "left"
        ).withColumn("group", coalesce("group", "profile"))
    )
    canonical = materialize(_build_canonical_officials(raw, clustered, profiles))
    return join_lookup(
        clustered.select("written_as", "mentions", "group"), canonical, "group"
    ).drop("group")
