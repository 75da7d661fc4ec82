"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Equivalent sets are deduplicated, and the rest are partitioned into bounded-size blocks that tend to
co-locate similar sets. Each set is sent to the blocks that contain one of its prefix tokens, where it probes
the inverted index with its adaptive prefix. Blocks report only connectivity and never enumerate all pairs.

A large near-duplicate cluster spans many blocks, so probing all of them with every member would be quadratic.
Instead, the first pass probes only a set's own block and its best candidate block, which connects most of
the cluster. In the second pass, only sets outside a token's largest component probe that token's other
blocks. Any similar pair that is still disconnected includes at least one such set, so no link is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmark.functions.columns import digest
from reelmark.llm.adaptive_prefix import (
    choose_prefix_level,
    count_similar,
    link_similar_sets,
    base_prefix,
)
from reelmark.llm.frames import (
    join_results,
    salted_lookup,
    document_key_columns,
    named,
    temp_column_name,
    short_lived_shuffles,
    split_groups_by_weight,
)
from reelmark.llm.shingle_sets import BATCH_BYTES, build_shingle_sets
from reelmark.operators.components import connected_components
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.sources.scratch import materialize, materialize_with_metrics, release

# Fixed weight added to each set's token count, which also limits the number of tiny sets per block.
_SET_OVERHEAD = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    Shingles are ``shingle_words`` words long. The threshold is treated as an exact decimal and compared using
    integer arithmetic. ``block_tokens`` and ``batch_bytes`` control per-task memory and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_tokens: int = 250_000
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                f"{self} needs a word per shingle and a threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` (distinct shingles in the full text) and ``component_id`` (the component's minimum id).

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. Text
    shorter than the shingle size yields one shingle. Null or blank text has no shingles and no links. A row
    with a null id has no links and a null component. Rows with the same id share their links. Existing
    columns with the output names are replaced; all rows and other columns are preserved.
    """
    sets, components = _compute_sets_and_components(docs, config, key, text)
    results = sets.join(components, "id", "left").select(
        "id",
        "checksum",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return join_results(docs, results, document_key_columns(key, text))


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each ``group_near_duplicates`` component, unchanged.

    Rows with identical id and text are deduplicated. All other rows without links are kept.
    """
    sets, components = _compute_sets_and_components(docs, config, key, text)
    release(sets)
    duplicate_col = temp_column_name(docs, "copy")
    duplicates = components.filter(F.col("id") != F.col("component")).select(
        F.col("id").alias(duplicate_col)
    )
    return docs.join(
        duplicates, F.col(key) == F.col(duplicate_col), "left_anti"
    ).dropDuplicates([key, text])


def count_links(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace ``n_links``, the exact number of other documents directly similar to each document.

    Text is shingled as in ``group_near_duplicates``. Rows with identical id and text count as one document.
    Rows with null or blank text or a null id have no links. All rows and other columns are preserved.

    Duplicates are counted without comparison. Every other similar pair must be verified block by block,
    so for a large cluster of distinct near-duplicates this is much more expensive than grouping.
    """
    doc_hash = F.when(F.col(key).isNotNull(), digest(key, text))
    texts = docs.select(
        *named(document_key_columns(key, text) | {"id": doc_hash}),
        F.col(text).alias("text"),
    )
    with short_lived_shuffles(docs.sparkSession):
        sets, duplicates, block_sets = _assign_blocks(texts, config)
        members = duplicates.select("id", "other").union(block_sets.select("id", "id"))
        class_sizes = materialize(
            members.groupBy("other").agg(F.count("*").alias("rows"))
        )
        block_counts = _count_links_by_block(
            block_sets.join(class_sizes.toDF("id", "copies"), "id"), config
        )
        totals = (
            block_counts.groupBy(F.col("id").alias("other"))
            .agg(F.sum("links").alias("links"))
            .join(class_sizes, "other")
        )
        totals = materialize(
            totals.select(
                "other", "rows", (F.col("links") + F.col("rows") - 1).alias("n_links")
            )
        )
        link_counts = materialize(salted_lookup(members, totals, "other").drop("other"))
        release(sets, duplicates, block_sets, class_sizes, block_counts, totals)
    return join_results(docs, link_counts, {"id": doc_hash}).fillna({"n_links": 0})


def _compute_sets_and_components(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize all shingle sets and the ``component`` of each linked ``id``."""
    texts = docs.select(
        *named(document_key_columns(key, text)), F.col(text).alias("text")
    )
    with short_lived_shuffles(docs.sparkSession):
        sets, duplicates, block_sets = _assign_blocks(texts, config)
        components = _cluster_sets(block_sets, duplicates.select("id", "other"), config)
        release(block_sets, duplicates)
    return sets, components


def _assign_blocks(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize all sets, their duplicates, and the remaining linkable sets with their assigned ``block``."""
    weight = F.array_size("tokens") + _SET_OVERHEAD
    sets, metrics = materialize_with_metrics(
        build_shingle_sets(
            texts, config.shingle_words, config.ratio, config.batch_bytes
        ),
        weight=F.sum(weight),
    )
    num_buckets = (metrics["weight"] or 0) * 2 // config.block_tokens + 1
    duplicates = _find_equivalent_sets(sets.dropna(), config.ratio)
    representatives = sets.dropna().join(
        duplicates.hint("merge"), ["id", "checksum"], "left_anti"
    )
    linkable_sets = representatives.select(
        "id",
        "size",
        "tokens",
        choose_prefix_level(F.col("size"), F.col("frequencies"), config.ratio).alias(
            "level"
        ),
        weight.alias("weight"),
        # Bucket by minimum token hash, which similar sets usually share.
        F.pmod(F.array_min("tokens"), F.lit(num_buckets)).alias("home"),
    )
    split_sets, _ = split_groups_by_weight(linkable_sets, "home", config.block_tokens)
    block_sets = materialize(
        split_sets.withColumn(
            "block", F.col("part") * num_buckets + F.col("home")
        ).drop("home", "part")
    )
    return sets, duplicates, block_sets


def _find_equivalent_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize a mapping from each redundant set to its representative, ``other``.

    Equal-size sets that differ only in shingles unique to them have the same links to all other sets. If they
    are also similar to each other, as exact duplicates are, only the one with the minimum id needs to be joined.
    """
    overlap = F.size("tokens").cast("long")
    meets_threshold = (
        overlap * threshold.denominator
        >= (2 * F.col("size") - overlap) * threshold.numerator
    )
    signatures = sets.filter(meets_threshold).select(
        "id", "checksum", digest("size", "tokens").alias("shape")
    )
    signature_counts = signatures.groupBy("shape").agg(
        F.min("id").alias("other"), F.count("*").alias("rows")
    )
    duplicate_groups = materialize(signature_counts.filter(F.col("rows") > 1))
    return materialize(
        salted_lookup(signatures, duplicate_groups, "shape")
        .filter(F.col("id") != F.col("other"))
        .drop("shape")
    )


def _build_prefix_index(
    block_sets: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return prefix token postings with each set's ``own`` block, and materialized counts per token and block."""
    prefix = base_prefix(F.col("size"), F.col("tokens"), config.ratio)
    postings = block_sets.select(
        "id", F.col("block").alias("own"), F.explode(prefix).alias("token")
    )
    token_blocks = materialize(
        postings.groupBy("token", F.col("own").alias("block")).agg(
            F.count("*").alias("rows")
        )
    )
    return postings, token_blocks


def _count_links_by_block(block_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize each set's ``links`` count for every block that contains one of its prefix tokens."""
    postings, token_blocks = _build_prefix_index(block_sets, config)
    hot_tokens = find_hot_keys(
        token_blocks.groupBy("token").agg(F.sum("rows").alias("rows")),
        "token",
        row_count="rows",
    )
    probes = materialize(
        lookup(postings, token_blocks, "token", hot_keys=hot_tokens)
        .select("id", "block")
        .distinct()
    )
    probe_groups = _group_probes_by_block(block_sets, probes, config)
    threshold = config.ratio
    link_counts = materialize(
        probe_groups.applyInArrow(
            lambda sets: count_similar(sets, threshold), "id binary, links long"
        )
    )
    release(token_blocks, probes)
    return link_counts


def _cluster_sets(
    block_sets: DataFrame, known_links: DataFrame, config: SimilarityConfig
) -> DataFrame:
    postings, token_blocks = _build_prefix_index(block_sets, config)
    # Tokens confined to one block are handled locally. Map the rest to the block where they are most frequent.
    multi_block_tokens = materialize(_most_common_per_token(token_blocks, "block"))

    best_blocks = (
        salted_lookup(postings, multi_block_tokens, "token")
        .filter(F.col("block") != F.col("own"))
        .groupBy("id")
        .agg(F.max(F.struct("share", "block"))["block"].alias("block"))
    )
    initial_probes = materialize(
        block_sets.select("id", "block").unionByName(best_blocks)
    )
    components = _materialize_components(
        _probe_blocks(block_sets, initial_probes, config).union(known_links)
    )

    group = F.coalesce("component", "id").alias("group")
    labelled_postings = postings.join(components, "id", "left").select(
        "id", "token", group
    )
    labelled_postings = materialize(
        salted_lookup(labelled_postings, multi_block_tokens, "token", "left_semi")
    )
    group_counts = labelled_postings.groupBy(
        "token", F.col("group").alias("largest")
    ).agg(F.count("*").alias("rows"))
    multi_group_tokens = materialize(_most_common_per_token(group_counts, "largest"))
    minority_postings = salted_lookup(
        labelled_postings, multi_group_tokens, "token"
    ).filter(F.col("group") != F.col("largest"))
    hot_tokens = find_hot_keys(multi_group_tokens, "token", row_count="rows")
    remaining_probes = materialize(
        lookup(
            minority_postings.select("id", "token"),
            token_blocks,
            "token",
            hot_keys=hot_tokens,
        )
        .select("id", "block")
        .distinct()
        .join(initial_probes, ["id", "block"], "left_anti")
    )
    if not remaining_probes.isEmpty():
        components = _materialize_components(
            _probe_blocks(block_sets, remaining_probes, config).union(components)
        )
    release(
        token_blocks,
        multi_block_tokens,
        initial_probes,
        labelled_postings,
        multi_group_tokens,
        remaining_probes,
    )
    return components


def _most_common_per_token(counts: DataFrame, value_col: str) -> DataFrame:
    """Return the most frequent ``value_col`` and its count (``share``) for each token with multiple values."""
    return (
        counts.groupBy("token")
        .agg(
            F.max(F.struct(F.col("rows").alias("share"), value_col)).alias("most"),
            F.sum("rows").alias("rows"),
        )
        .select("token", "rows", "most.*")
        .filter(F.col("share") < F.col("rows"))
    )


def _probe_blocks(
    block_sets: DataFrame, probes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Probe each set's target blocks and return the resulting links."""
    id_type = dict(block_sets.dtypes)["id"]
    threshold = config.ratio
    schema = f"id {id_type}, other {id_type}"
    return _group_probes_by_block(block_sets, probes, config).applyInArrow(
        lambda sets: link_similar_sets(sets, threshold), schema
    )


def _group_probes_by_block(
    block_sets: DataFrame, probes: DataFrame, config: SimilarityConfig
) -> GroupedData:
    """Group each block's sets with its probes. Hot blocks are replicated, with probes split across the replicas."""
    split_probes, block_parts = split_groups_by_weight(
        probes.join(block_sets.select("id", "weight"), "id"),
        "block",
        2 * config.block_tokens,
    )
    roles = (
        split_probes.select("block", "part", "id", F.lit(True).alias("probes"))
        .union(
            block_sets.join(block_parts, "block").select(
                "block", "part", "id", F.lit(False)
            )
        )
        .groupBy("id", "block", "part")
        .agg(F.max("probes").alias("probes"), F.max(~F.col("probes")).alias("indexed"))
    )
    return roles.join(block_sets.drop("block", "weight"), "id").groupBy("block", "part")


def _materialize_components(links: DataFrame) -> DataFrame:
    return materialize(connected_components(materialize(links)).toDF("id", "component"))
