"""Exact and near-duplicate detection using min-max hashing, verified on full shingle sets.

1. Exact duplicates are linked first, and only one representative goes to the next stage.
2. Texts with a matching signature band share an LSH bucket, with one chosen as its leader. Buckets
   with the same leader form a candidate group, so a pair sharing thirty bands is compared about once.
3. Each candidate group is verified in bounded-size batches (trials). A trial compares all its texts
   pairwise and returns one edge per text rather than every matching pair.
4. An oversized group needs several trials. Its largest component is then treated as resolved, and
   members with too many unique shingles to match are pruned. Each remaining member is compared
   with every other member.

No bucket is capped, and a group of close duplicates of any size is processed in linear time.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.components import connected_components
from tallyfit.llm.frames import (
    chunked_udf,
    column,
    select_id_and_text,
    stored,
    clean_text_column,
)
from tallyfit.llm.shingles import MinMaxHasher, cluster_by_jaccard, build_shingle_sets
from tallyfit.operators.lookup import join_lookup
from tallyfit.sources.workspace import checkpoint_df

# Shingles per unit of trial size (the "seats" column). Every text counts as at least one unit.
SHINGLES_PER_SEAT = 1000
# Large buckets are detected from a sample of documents (scouts). A bucket of 3,000 documents has a
# one-in-a-trillion chance of falling below the sample count threshold.
DOCUMENTS_PER_SCOUT = 64
SCOUTS_IN_LARGE_BUCKET = 8
# A large bucket must also hold at least this fraction of all band keys, which bounds their number.
LARGE_BUCKET_SHARE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate generation settings.

    A pair with similarity s is missed with probability ``(1 - s ** (2 * permutations_per_band)) **
    bands``: by default five in a million at 0.8 and far less above it. A lower threshold needs
    fewer permutations per band. ``trial_size`` only affects batching, not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    permutations_per_band: int = 3
    trial_size: int = 500

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a group of exact and near duplicates.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null, empty and blank texts have no shingles and no matches. Rows sharing an id are treated as
    one document, with the matches of all its texts and the largest shingle count. Rows with a null
    id and other columns are ignored. Empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    signatures = stored(_compute_signatures(texts, similarity), "signatures")
    non_empty = signatures.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("n")
    )
    with_roots = join_lookup(
        non_empty, digest_groups.filter("n > 1").drop("n"), ["digest"]
    )
    exact_edges = with_roots.filter("doc_id != root").selectExpr(
        "doc_id AS node", "root"
    )
    candidate_groups = checkpoint_df(
        _build_candidate_groups(with_roots.filter("root IS NULL OR doc_id = root"))
    )
    components = _find_verified_components(
        candidate_groups, exact_edges, texts, similarity
    )
    return (
        signatures.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per group from ``find_duplicate_groups``, preserving all columns.

    If several rows share the retained id, one with the longest text is kept. Rows with a null id
    are always kept.
    """
    groups = find_duplicate_groups(docs, similarity, id_column, text_column)
    duplicate_ids = checkpoint_df(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    rows = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        F.struct(
            F.length(clean_text_column(text_column)), clean_text_column(text_column)
        ).alias("order"),
        F.struct("*").alias("row"),
    )
    flagged = join_lookup(rows, duplicate_ids, ["doc_id"])
    deduplicated = flagged.filter("kept IS NULL").select("row")
    if duplicate_ids.filter("kept").count():
        longest_rows = (
            flagged.filter("kept")
            .groupBy("doc_id")
            .agg(F.max_by("row", "order").alias("row"))
        )
        deduplicated = deduplicated.union(longest_rows.select("row"))
    return deduplicated.select("row.*")


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    hasher = MinMaxHasher(similarity.bands, similarity.permutations_per_band)

    def compute_chunk_signatures(chunk: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        band_keys = pa.array(
            [hasher.band_keys(shingles) for shingles in shingle_sets],
            pa.list_(pa.int64()),
        )
        return pa.StructArray.from_arrays([sizes, band_keys], ["n_shingles", "bands"])

    signature = chunked_udf(
        compute_chunk_signatures, "n_shingles long, bands array<long>"
    )("text").alias("signature")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    return texts.select("doc_id", digest, signature).select(
        "doc_id", "digest", "signature.*"
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every document in its multi-document buckets, including itself.

    To avoid skew, only small buckets are shuffled to a single task. Large buckets are detected by
    sampling and use the smallest sampled id as their leader, assigned with a broadcast join.
    """
    members = signatures.selectExpr("doc_id", "n_shingles", "explode(bands) AS bucket")
    sample = members.filter(f"pmod(hash(doc_id, 'scout'), {DOCUMENTS_PER_SCOUT}) = 0")
    sample_counts = sample.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    min_count = F.greatest(
        sample.agg(F.count("*")).scalar() * LARGE_BUCKET_SHARE,
        F.lit(SCOUTS_IN_LARGE_BUCKET),
    )
    large_buckets = F.broadcast(
        checkpoint_df(sample_counts.filter(F.col("n") >= min_count).drop("n"))
    )
    small_bucket_members = (
        members.join(large_buckets, "bucket", "left_anti")
        .withColumn("leader", F.expr("min(doc_id) OVER (PARTITION BY bucket)"))
        .withColumn("last", F.expr("max(doc_id) OVER (PARTITION BY bucket)"))
    )
    candidates = (
        small_bucket_members.filter("leader != last")
        .drop("last")
        .union(members.join(large_buckets, "bucket"))
    )
    weight = F.greatest(F.max("n_shingles") / SHINGLES_PER_SEAT, F.lit(1)).alias(
        "seats"
    )
    return candidates.groupBy("leader", "doc_id").agg(weight)


def _find_verified_components(
    candidate_groups: DataFrame,
    known_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find connected components from the known edges and verified matches within each group."""
    candidate_texts = checkpoint_df(
        _get_member_texts(candidate_groups, texts).distinct()
    )
    num_trials = F.ceil(F.sum("seats") / similarity.trial_size).alias("parts")
    oversized_groups = checkpoint_df(
        candidate_groups.groupBy("leader").agg(num_trials).filter("parts > 1")
    )

    # Replicate the leader to every trial in its group to connect close duplicates across trials.
    initial_trials = join_lookup(
        candidate_groups, oversized_groups, ["leader"]
    ).selectExpr(
        "leader",
        "doc_id",
        """explode(IF(doc_id = leader, sequence(0L, coalesce(parts, 1) - 1),
                      array(pmod(xxhash64(doc_id, leader), coalesce(parts, 1))))) AS trial""",
    )
    components = connected_components(
        known_edges.union(_try(initial_trials, candidate_texts, similarity))
    )
    if not oversized_groups.count():
        return components

    oversized_members = checkpoint_df(
        join_lookup(
            candidate_groups, oversized_groups.select("leader"), ["leader"], "inner"
        )
    )
    member_texts = checkpoint_df(_get_member_texts(oversized_members, candidate_texts))
    eligible_members = oversized_members.join(
        _filter_by_shingle_overlap(member_texts, similarity), "doc_id", "left_semi"
    )
    remaining_trials = _build_remaining_comparisons(
        eligible_members, components, similarity
    )
    return connected_components(
        components.union(_try(remaining_trials, member_texts, similarity))
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return join_lookup(texts, members.select("doc_id").distinct(), ["doc_id"], "inner")


def _filter_by_shingle_overlap(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of texts that share enough shingles with the others to reach the threshold.

    A commonly quoted passage can put many otherwise unrelated texts in one candidate group. This
    filter prunes them in linear time without losing any true match.
    """

    def compute_shingles(chunk: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    versioned = texts.withColumn("version", F.xxhash64("text"))
    threshold = similarity.fraction
    low_overlap = (
        versioned.withColumn(
            "shingles", chunked_udf(compute_shingles, "array<long>")("text")
        )
        # A plain explode would add an inferred filter that recomputes the shingles.
        .selectExpr(
            "*", "bigint(size(shingles)) AS size", "explode_outer(shingles) AS shingle"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            *(F.min(c).alias(c) for c in ("doc_id", "version", "size")),
        )
        .filter("n = 1")
        .groupBy("doc_id", "version", "size")
        .agg(F.count("*").alias("own"))
        .filter(
            f"(size - own) * {threshold.denominator} < size * {threshold.numerator}"
        )
    )
    return versioned.join(low_overlap, ["doc_id", "version"], "left_anti").select(
        "doc_id"
    )


def _build_remaining_comparisons(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build trials comparing each member outside its group's largest component with all others."""
    labelled = checkpoint_df(
        members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).withColumn("root", F.coalesce("root", "doc_id"))
    )
    partition_counts = (
        labelled.groupBy("leader", "root")
        .agg(F.ceil(F.sum("seats")).alias("seats"))
        .groupBy("leader")
        .agg(
            F.max_by("root", F.struct("seats", "root")).alias("largest"),
            F.ceil(F.max("seats") / similarity.trial_size).alias("settled"),
            F.ceil((F.sum("seats") - F.max("seats")) / similarity.trial_size).alias(
                "open"
            ),
        )
        .filter("open > 0")
    )
    hash_expr = "xxhash64(doc_id)"
    return (
        join_lookup(labelled, partition_counts, ["leader"], "inner")
        .selectExpr(
            "leader",
            "doc_id",
            f"IF(root = largest, open + pmod({hash_expr}, settled), pmod({hash_expr}, open)) AS part",
            "explode(sequence(0L, open + IF(root = largest, 0, settled) - 1)) AS other",
        )
        .selectExpr(
            "leader",
            "doc_id",
            "struct(least(part, other), greatest(part, other)) trial",
        )
    )


def _try(
    trials: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each trial by exact Jaccard similarity, linking texts to their cluster's lowest id."""

    def cluster_trial(trial: pa.Table) -> pa.Table:
        trial = trial.sort_by("doc_id")
        shingle_sets = build_shingle_sets(
            trial["text"].combine_chunks(), similarity.shingle_words
        )
        nodes = trial["doc_id"].to_numpy()
        roots = nodes[cluster_by_jaccard(shingle_sets, similarity.fraction)]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    by_trial = trials.join(texts, "doc_id").groupBy("leader", "trial")
    return by_trial.applyInArrow(cluster_trial, "node long, root long")
