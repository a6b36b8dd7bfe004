"""Fuzzy matching and entity resolution for persons with no shared identifier."""

from collections import defaultdict
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    unhex,
    when,
)

from feedmirror.functions.text import digest, normalize_text
from feedmirror.identity.clusters import with_cluster_id
from feedmirror.models.person_match import MATCH_THRESHOLD, MatchModel
from feedmirror.operators.changes import live
from feedmirror.operators.fan_out import skew_aware_join
from feedmirror.operators.graph import connected_components, with_component
from feedmirror.operators.joins import look_up
from feedmirror.operators.similar_text import (
    fuzzy_join_records,
    drop_singleton_blocks,
    find_similar_texts,
)
from feedmirror.session import materialize

PROFILE_FIELDS = ("nm_f", "nm_i", "nm_o", "ad")

_FIELDS_BY_CARDINALITY = ("nm_i", "nm_o", "nm_f", "ad")


def find_probable_duplicates(person_mirror: DataFrame) -> DataFrame:
    """Return pairs of live keys with the same address and given name, and surnames within edit distance 2."""
    match_cols = ("nm_f", "nm_i", "ad")
    normalized = (
        live(person_mirror)
        .select("nk", *(normalize_text(name).alias(name) for name in match_cols))
        .dropna()
    )
    blocked = normalized.select(
        digest("nm_i", "ad").alias("block"), col("nm_f").alias("text"), "nk"
    )
    candidates = materialize(drop_singleton_blocks(blocked).distinct())
    persons = candidates.drop("block_size")
    equal_surnames = persons.groupBy("block", "text").count().filter("count > 1")
    surname_pairs = find_similar_texts(candidates).union(
        equal_surnames.select("block", "text", "text", lit(0))
    )
    left_matches = surname_pairs.join(
        persons.toDF("block", "text_a", "one"), ["block", "text_a"]
    )
    return (
        skew_aware_join(
            left_matches, persons.toDF("block", "text_b", "other"), ["block", "text_b"]
        )
        .filter("IF(distance = 0, one < other, one != other)")
        .groupBy(
            least("one", "other").alias("nk_a"), greatest("one", "other").alias("nk_b")
        )
        .agg(F.min("distance").alias("distance"))
    )


def resolve_entities(
    versions: DataFrame, model: MatchModel, min_score: float = MATCH_THRESHOLD
) -> DataFrame:
    """Merge document clusters into entities when the model predicts that they belong to the same person.

    Returns each `hash_dc` with its exact-match `cluster_id`, its `entity_id`, the entity's `n_clusters`, and the
    `match_score` of the best link that merged its cluster (null if it was not merged).

    Comparison runs on deduplicated profiles of names and address. Every pair of profiles that can reach `min_score`
    is scored, even if a field is completely different or missing.
    An incomplete profile that matches several distinct entities is ambiguous and is merged with none of them.
    """
    profile = _build_profile(struct(*PROFILE_FIELDS)).alias("profile")
    doc_profiles = materialize(
        with_cluster_id(versions.select("hash_dc", profile).distinct(), versions)
    )
    # Links far outnumber clusters and are shuffled many times, so replace long pseudonyms with numeric surrogate keys.
    clusters = _with_unique_id(
        doc_profiles.select("cluster_id").dropna().distinct(), "cluster"
    )
    cluster_profiles = look_up(
        doc_profiles.select("cluster_id", "profile"), clusters, ["cluster_id"], "left"
    )
    links = materialize(
        _predict_links(
            materialize(cluster_profiles.drop("cluster_id")), model, min_score
        )
    )
    endpoints = links.select(
        explode(array("cluster", "anchor")).alias("cluster"), "score"
    )
    best_scores = (
        endpoints.groupBy("cluster")
        .agg(F.max("score").alias("match_score"))
        .join(clusters, "cluster")
    )

    linked = materialize(
        with_component(
            best_scores, connected_components(links.drop("score")), "cluster", "entity"
        )
    )
    entities = linked.groupBy("entity").agg(
        F.min("cluster_id").alias("entity_id"), count("*").alias("n_clusters")
    )
    merged = look_up(linked, entities, ["entity"]).select(
        "cluster_id", "entity_id", "n_clusters", "match_score"
    )
    documents = look_up(
        doc_profiles.select("cluster_id", "hash_dc").distinct(),
        merged,
        ["cluster_id"],
        "left",
    )
    return documents.withColumn(
        "entity_id", coalesce("entity_id", "cluster_id")
    ).fillna({"n_clusters": 1})


def classify_pairs(pairs: DataFrame, model: MatchModel, min_score: float) -> DataFrame:
    """Add `score` and `is_match` to pairs of persons. Pairs missed by candidate generation are non-matches."""
    profile_cols = {
        f"profile_{side}": _build_profile(col(f"person_{side}")) for side in "ab"
    }
    scored = materialize(model.score(pairs).withColumns(profile_cols))
    profiles = scored.select(explode(array(*profile_cols)).alias("profile")).distinct()
    symmetric_expr = (
        "stack(2, a.profile, b.profile, b.profile, a.profile) AS (profile_a, profile_b)"
    )
    candidates = (
        _candidates(profiles, model, min_score)
        .selectExpr(symmetric_expr, "true AS is_found")
        .distinct()
    )
    is_match = col("is_found").isNotNull() & (col("score") >= min_score)
    return (
        scored.join(candidates, list(profile_cols), "left")
        .withColumn("is_match", is_match)
        .drop("is_found", *profile_cols)
    )


def _with_unique_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column, materialized so that the IDs stay stable after executor loss."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


def _build_profile(person: Column) -> Column:
    return struct(
        *(normalize_text(person[name]).alias(name) for name in PROFILE_FIELDS)
    )


def _candidates(profiles: DataFrame, model: MatchModel, min_score: float) -> DataFrame:
    """Generate candidate row pairs `a`, `b`, including every pair whose `profile` values can match.

    Each side lists its non-null `fields`, and `a` never has more fields than `b`. There is one blocking rule per
    observed field set and minimal set of fields that the model requires to agree. Other fields are ignored for
    blocking. A pair appears once per block that it shares.
    """
    non_null_fields = [
        when(col("profile")[name].isNotNull(), name) for name in PROFILE_FIELDS
    ]
    profiles = materialize(
        profiles.withColumn("fields", array_compact(array(*non_null_fields)))
    )
    field_sets = sorted(
        tuple(row.fields) for row in profiles.select("fields").distinct().collect()
    )
    agreements = model.least_agreements(profiles.sparkSession, min_score)
    blocking_rules = defaultdict(list)
    for left_fields, right_fields in combinations_with_replacement(
        sorted(field_sets, key=len), 2
    ):
        for key_fields in agreements.get(
            frozenset(left_fields).intersection(right_fields, model.fields), []
        ):
            blocking_rules[left_fields, key_fields].append(right_fields)
    if not blocking_rules:
        return profiles.select(struct("*").alias("a"), struct("*").alias("b")).limit(0)

    def assign_blocks(
        blocks: list[tuple[list[tuple[str, ...]], frozenset[str]]],
    ) -> DataFrame:
        entries = []
        for block_id, (block_field_sets, key_fields) in enumerate(blocks):
            texts = array(
                *(
                    f"profile.{name}"
                    for name in _FIELDS_BY_CARDINALITY
                    if name in key_fields
                )
            )
            entry = struct(
                lit(block_id).alias("block"), texts.cast("array<string>").alias("texts")
            )
            entries.append(
                when(
                    array_join("fields", " ").isin(*map(" ".join, block_field_sets)),
                    entry,
                )
            )
        return profiles.select(
            struct("*").alias("record"), inline(array_compact(array(*entries)))
        )

    left = assign_blocks(
        [([left_fields], key_fields) for left_fields, key_fields in blocking_rules]
    )
    right = assign_blocks(
        [
            (right_sets, key_fields)
            for (_, key_fields), right_sets in blocking_rules.items()
        ]
    )
    pairs = fuzzy_join_records(
        left, right, max(len(key_fields) for _, key_fields in blocking_rules)
    )
    return pairs.filter("a.fields != b.fields OR a.profile <= b.profile")


def _predict_links(
    cluster_profiles: DataFrame, model: MatchModel, min_score: float
) -> DataFrame:
    """Return `cluster`-to-`anchor` links that connect all clusters with matching profiles.

    Profiles with more fields are linked first, so that less complete ones can be checked against resolved entities.
    """
    memberships = cluster_profiles.select(
        unhex(digest("profile")).alias("id"), "profile", "cluster"
    )
    profiles = memberships.groupBy("id", "profile").agg(
        F.min("cluster").alias("anchor"),
        expr("min(cluster) != max(cluster) AS is_shared"),
    )
    pairs = _candidates(profiles, model, min_score).filter(
        "a.id != b.id OR a.is_shared"
    )
    for side in "ab":
        row = col(side)
        side_cols = {
            "id": row.id,
            "anchor": row.anchor,
            "size": size(row.fields),
            "person": row.profile,
        }
        pairs = pairs.withColumns(
            {f"{name}_{side}": column for name, column in side_cols.items()}
        ).drop(side)
    # Materialize before filtering, or Spark would score each pair once for the filter and again for the result.
    matches = materialize(model.score(pairs).drop("person_a", "person_b")).filter(
        col("score") >= min_score
    )

    links = cluster_profiles.selectExpr(
        "cluster", "cluster AS anchor", "0D AS score"
    ).limit(0)
    for (n_fields,) in sorted(
        matches.select("size_a").distinct().collect(), reverse=True
    ):
        accepted = matches.filter(col("size_a") == n_fields)
        if n_fields < len(PROFILE_FIELDS):
            resolved = with_component(
                memberships,
                connected_components(links.drop("score")),
                "cluster",
                "entity",
            )
            accepted = _filter_unambiguous_matches(accepted, resolved)
        links = links.union(materialize(_link_matched_profiles(accepted, memberships)))
    return links


def _filter_unambiguous_matches(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Drop matches of incomplete profiles that have more than one candidate entity.

    A profile's candidates are the entities of the more complete profiles that it matches. If there are none, it
    inherits the candidates of the equally complete profiles that it matches.
    """

    def aggregate_entity_bounds(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )

    def propagate_bounds(edges: DataFrame, bounds: DataFrame) -> DataFrame:
        return aggregate_entity_bounds(
            look_up(
                edges.toDF("id", "other"),
                bounds.withColumnRenamed("id", "other"),
                ["other"],
            )
        )

    known_bounds = aggregate_entity_bounds(
        known.selectExpr("id", "entity AS first", "entity AS last")
    )
    direct_bounds = materialize(
        propagate_bounds(
            matches.filter("size_a < size_b").select("id_a", "id_b"), known_bounds
        )
    )
    peer_edges = matches.filter("size_a = size_b").selectExpr(
        "stack(2, id_a, id_b, id_b, id_a)"
    )
    all_bounds = direct_bounds.union(
        propagate_bounds(peer_edges, direct_bounds).join(
            direct_bounds, "id", "left_anti"
        )
    )
    for side in "ab":
        matches = look_up(
            matches,
            all_bounds.toDF(f"id_{side}", f"first_{side}", f"last_{side}"),
            [f"id_{side}"],
            "left",
        )
    return matches.filter("least(first_a, first_b) <=> greatest(last_a, last_b)")


def _link_matched_profiles(matches: DataFrame, memberships: DataFrame) -> DataFrame:
    """Link the clusters that contain matching profiles.

    A profile's lowest-numbered cluster is its anchor, so its other clusters need only one link each, regardless of
    how many profiles it matches.
    """
    endpoints = matches.selectExpr(
        "stack(2, id_a, anchor_a, id_b, anchor_b) AS (id, anchor)", "score"
    )
    best_scores = endpoints.groupBy("id", "anchor").max("score")
    member_links = look_up(memberships, best_scores, ["id"]).select(
        "cluster", "anchor", "max(score)"
    )
    links = matches.selectExpr(
        "anchor_a AS cluster", "anchor_b AS anchor", "score"
    ).union(member_links)
    return (
        links.filter("cluster != anchor")
        .groupBy("cluster", "anchor")
        .agg(F.max("score").alias("score"))
    )
