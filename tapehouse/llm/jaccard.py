"""An exact n-gram Jaccard self-join over a token-group matrix (Li, Yu and Koudas 2021).

1. Similar documents are partitioned into small groups in which every member matches the leader.
2. The matrix stores the union of each group's shingles.
3. The unions give an upper bound on the overlap of any two members, pruning nearly all group pairs.
4. Members are compared only for candidate group pairs not already known to be connected, so a
   cluster of a million near duplicates needs about a million comparisons.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tapehouse.llm.components import linked_classes
from tapehouse.llm.selection import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    key_documents,
    sparse_join,
    exclude_documents,
)
from tapehouse.llm.shingles import ShingleGroup, Similarity
from tapehouse.llm.tasks import map_rows, map_text, text_bytes
from tapehouse.llm.token_matrix import find_shared_columns
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.tiles import tile_count, tiled_join
from tapehouse.operators.unions import union_by_name
from tapehouse.workspace import materialize_as_parquet

# Target shingle count per partition of documents sharing an anchor. Each document counts as at
# least `_MIN_WEIGHT` shingles, which bounds both the union size and the number of members.
PART_SHINGLES = 65_536

_MIN_WEIGHT = 1_024
_MAX_CANDIDATE_LEADERS = 8
_SKETCH_SCHEMA = "struct<n_shingles: bigint, anchor: bigint, digest: bigint>"
_PAIR_SCHEMA = "doc_id bigint, other_id bigint, jaccard double"
_CONTENT_SCHEMA = "struct<union: binary, bits: binary>"
_GROUP_SCHEMA = f"group bigint, leader bigint, size bigint, members array<bigint>, content {_CONTENT_SCHEMA}"


def find_jaccard_components(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``(doc_id, text)`` row.

    ``component_id`` is the minimum id in the connected component of matching documents; the
    threshold is inclusive. Texts that are null or have no words never match. Rows with the same id
    form one node with all their edges, and rows with a null id never match and have a null
    component. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(documents, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each component from `find_jaccard_components`.

    Preserves all columns, rows with a null id or no words, and distinct texts that share a retained
    id. Rows with the same retained id and text are deduplicated to one row.
    """
    counts = _assign_components(documents, similarity).filter(_is_linkable())
    counts = counts.groupBy(DOCUMENT_KEY_COLUMN, "doc_id", "component_id").count()
    is_near_duplicate = F.col("doc_id") != F.col("component_id")
    duplicates = materialize_as_parquet(
        counts.filter(is_near_duplicate | (F.col("count") > 1))
    )
    unique_docs = exclude_documents(documents, duplicates)
    repeated_keys = duplicates.filter(~is_near_duplicate)
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = sparse_join(
        key_documents(documents), repeated_keys, DOCUMENT_KEY_COLUMN
    ).dropDuplicates([DOCUMENT_KEY_COLUMN])
    return unique_docs.union(deduplicated.select("row.*"))


def find_jaccard_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return all matching pairs as ``(doc_id, other_id, jaccard)``, with the smaller id first.

    Documents with identical shingle sets are represented by the minimum id, and the others are
    paired only with it. Edge cases are handled as in `find_jaccard_components`. A cluster of n near
    duplicates has up to n^2 / 2 pairs, so prefer that function when only components are needed.
    """
    texts, profile = _profile_documents(documents, similarity)
    linkable = profile.filter(_is_linkable())
    canonical_keys = linkable.groupBy("anchor", "digest").agg(
        F.min(DOCUMENT_KEY_COLUMN).alias("first")
    )
    labelled = materialize_as_parquet(
        skew_aware_join(linkable.distinct(), canonical_keys, ["anchor", "digest"])
    )
    is_canonical = F.col(DOCUMENT_KEY_COLUMN) == F.col("first")
    duplicates = labelled.filter(~is_canonical)
    distinct_texts = sparse_join(
        texts, duplicates.select(DOCUMENT_KEY_COLUMN), DOCUMENT_KEY_COLUMN, "left_anti"
    )
    groups = _DocumentGroups(distinct_texts, labelled.filter(is_canonical), similarity)
    postings, contents = groups.index()

    with_counts = skew_aware_join(postings, postings.groupBy("rank").count(), ["rank"])
    partners = with_counts.select("rank", "count", _partner_struct().alias("partner"))
    candidates = _filter_candidate_pairs(
        tiled_join(with_counts, partners, ["rank"], "count"), similarity
    )
    pair_contents = _join_pair_contents(candidates, contents).union(
        groups.with_themselves()
    )
    matches = map_rows(pair_contents, partial(_match_members, similarity), _PAIR_SCHEMA)
    matches = matches.union(duplicates.select("first.doc_id", "doc_id", F.lit(1.0)))
    return matches.filter(F.col("doc_id") != F.col("other_id")).distinct()


def _assign_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    texts, profile = _profile_documents(documents, similarity)
    groups = _DocumentGroups(texts, profile.filter(_is_linkable()), similarity)
    postings, contents = groups.index()

    hub_pairs = materialize_as_parquet(_generate_hub_pairs(postings, similarity))
    edges = groups.inner_links().unionByName(_open(hub_pairs, contents, similarity))
    components = materialize_as_parquet(linked_classes(edges))
    remaining_pairs = _generate_cross_component_pairs(postings, components, similarity)
    remaining_pairs = remaining_pairs.join(hub_pairs, ["group", "other"], "left_anti")
    new_edges = materialize_as_parquet(_open(remaining_pairs, contents, similarity))
    if not new_edges.isEmpty():
        components = linked_classes(new_edges.union(components))

    labels = components.toDF("doc_id", "component_id")
    labelled = skew_aware_join(profile, labels, ["doc_id"], "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _is_linkable() -> Column:
    return F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)


def _profile_documents(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return texts with a non-null id and the materialized `_compute_sketch` output of all rows."""
    texts = documents.select(document_key(), "doc_id", "text")
    sketched = texts.withColumn(
        "sketch", map_text(partial(_compute_sketch, similarity), _SKETCH_SCHEMA)
    )
    profile = materialize_as_parquet(
        sketched.select(DOCUMENT_KEY_COLUMN, "doc_id", "sketch.*")
    )
    return texts.dropna(subset="doc_id"), profile


def _compute_sketch(similarity: Similarity, text: bytes) -> tuple[int, int, int]:
    """Return the size, anchor and digest of the text's shingle set.

    The anchor is a blocking key built from the two smallest hashes, which similar sets often share.
    """
    shingles = similarity.shingles(text)
    anchor, digest = (
        xxh3_64_intdigest(hashes.tobytes()) >> 1 for hashes in (shingles[:2], shingles)
    )
    return len(shingles), anchor, digest


def _assign_partitions(profile: DataFrame) -> DataFrame:
    """Assign a partition key (``part``) to each document whose anchor or id is not unique."""
    weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
    shared_anchors = (
        profile.groupBy("anchor")
        .agg(
            F.count("*").alias("members"), F.ceil(weight / PART_SHINGLES).alias("parts")
        )
        .filter(F.col("members") > 1)
    )
    duplicate_ids = profile.groupBy("doc_id").count().filter(F.col("count") > 1)
    joined = skew_aware_join(profile, shared_anchors, ["anchor"], "left")
    joined = skew_aware_join(
        joined, materialize_as_parquet(duplicate_ids), ["doc_id"], "left"
    )
    partition_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(DOCUMENT_KEY_COLUMN), F.col("parts"))
    ).alias("part")
    return (
        joined.dropna(how="all", subset=["parts", "count"])
        .select(DOCUMENT_KEY_COLUMN, partition_key)
        .distinct()
    )


class _DocumentGroups:
    """Disjoint groups of similar documents.

    Only documents selected by `_assign_partitions` are shuffled and materialized, in groups keyed
    by the hash of their leader's key. Every other document is a singleton group keyed by its id,
    whose shingles are computed from the text on demand.
    """

    def __init__(self, texts: DataFrame, profile: DataFrame, similarity: Similarity):
        self._similarity = similarity
        partitions = materialize_as_parquet(_assign_partitions(profile))
        partitioned_texts = (
            sparse_join(texts, partitions, DOCUMENT_KEY_COLUMN)
            .select(
                "part",
                F.xxhash64(DOCUMENT_KEY_COLUMN).alias("group"),
                "doc_id",
                text_bytes(),
            )
            .repartition("part")
            .sortWithinPartitions("part", "doc_id", "group")
        )
        self._stored = materialize_as_parquet(
            map_rows(
                partitioned_texts, partial(_form_groups, similarity), _GROUP_SCHEMA
            )
        )
        self._loners, singleton_profile = (
            sparse_join(rows, partitions, DOCUMENT_KEY_COLUMN, "left_anti").withColumn(
                "group", F.col("doc_id")
            )
            for rows in (texts, profile)
        )
        singleton_headers = singleton_profile.select("group", "doc_id", "n_shingles")
        self._headers = self._stored.select("group", "leader", "size").union(
            singleton_headers
        )
        self._cell_count = profile.agg(F.sum("n_shingles")).first()[0] or 0

    def index(self) -> tuple[DataFrame, DataFrame]:
        """Return the postings from `_build_prefix_postings` and the contents of their groups."""
        singletons = self._loners.select("group", text_bytes().alias("text"))
        unions = union_by_name(
            [self._stored.select("group", "content.union"), singletons]
        )
        columns = find_shared_columns(
            unions, self._similarity.shingles, self._cell_count
        )
        postings = materialize_as_parquet(
            _build_prefix_postings(
                columns.join(self._headers, "group"), self._similarity
            )
        )
        group_ids = materialize_as_parquet(postings.select("group").distinct())
        return postings, materialize_as_parquet(self._contents(group_ids))

    def _contents(self, group_ids: DataFrame) -> DataFrame:
        shingles = self._similarity.shingles
        content = map_text(
            lambda text: ShingleGroup.of([shingles(text)]), _CONTENT_SCHEMA
        )
        stored, singletons = (
            sparse_join(rows, group_ids, "group")
            for rows in (self._stored, self._loners)
        )
        singletons = singletons.select("group", F.array("doc_id"), content)
        return stored.select("group", "members", "content").union(singletons)

    def with_themselves(self) -> DataFrame:
        return self._stored.select("members", "content", "members", "content")

    def inner_links(self) -> DataFrame:
        return self._stored.select(
            F.explode("members").alias("node"), F.col("leader").alias("neighbour")
        )


def _form_groups(similarity: Similarity, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Assign each document to a recent group whose leader it matches, or start a new group.

    A group's ``size`` is the size of its smallest shingle set.
    """
    for _, partition in groupby(rows, itemgetter(0)):
        groups: list[tuple[int, list, list]] = []
        for (_, group_id, doc_id, text), _ in groupby(partition):
            shingles = similarity.shingles(text)
            for _, ids, shingle_sets in groups[-_MAX_CANDIDATE_LEADERS:]:
                if similarity.links(shingles, shingle_sets[0]):
                    ids.append(doc_id)
                    shingle_sets.append(shingles)
                    break
            else:
                groups.append((group_id, [doc_id], [shingles]))
        for group_id, ids, shingle_sets in groups:
            yield group_id, ids[0], min(map(len, shingle_sets)), ids, ShingleGroup.of(
                shingle_sets
            )


def _build_prefix_postings(columns: DataFrame, similarity: Similarity) -> DataFrame:
    """Build prefix-filter postings for each group's rarest shared matrix columns.

    ``remaining`` counts the shared columns from the posting onward. If two members match, their
    entire overlap lies at or after the first column their groups share. Columns with too few
    remaining therefore need no posting, and most groups have none.
    """
    min_overlap = F.ceil(F.col("size") * similarity.percent / 100)
    prefix_length = (F.size("ranks") - min_overlap + 1).cast("int")
    return (
        columns.filter(prefix_length > 0)
        .select(
            "group",
            "leader",
            "size",
            F.size("ranks").cast("bigint").alias("shared"),
            F.posexplode(F.slice("ranks", 1, prefix_length)).alias("place", "rank"),
        )
        .withColumn("remaining", F.col("shared") - F.col("place"))
        .drop("place")
    )


def _filter_candidate_pairs(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return distinct posting/``partner`` group pairs whose overlap bound can meet the threshold.

    The group with the larger union comes second, so that it is never replicated in a shuffle.
    """
    bound = F.least("remaining", "partner.remaining")
    sizes = F.col("size"), F.col("partner.size")
    can_match = similarity.reached(bound, *sizes) & similarity.reachable(
        bound, F.greatest(*sizes)
    )
    sides = F.struct("shared", "group"), F.struct("partner.shared", "partner.group")
    return (
        pairs.filter(can_match & (sides[0] != sides[1]))
        .select(
            F.least(*sides).group.alias("group"),
            F.greatest(*sides).group.alias("other"),
        )
        .distinct()
    )


def _partner_struct(*leading_cols: Column) -> Column:
    return F.struct(*leading_cols, "group", "size", "shared", "remaining")


def _generate_hub_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair the groups in each posting list with its hub, the one with the highest shared ratio."""
    centrality = (F.col("shared") / F.col("size")).alias("centrality")
    hubs = postings.groupBy("rank").agg(
        F.max(_partner_struct(centrality)).alias("partner")
    )
    return _filter_candidate_pairs(
        skew_aware_join(postings, hubs, ["rank"]), similarity
    )


def _generate_cross_component_pairs(
    postings: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all candidate pairs whose groups are in different components.

    In such a pair, at least one group is outside the posting list's largest component. Only those
    groups are joined against the posting list, which is split into tiles if it is long.
    """
    labelled = skew_aware_join(
        postings, components.toDF("leader", "component"), ["leader"], "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "leader"))
    multi_component_ranks = (
        labelled.groupBy("rank", "component")
        .count()
        .groupBy("rank")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            tile_count(F.sum("count")).alias("tiles"),
        )
        .filter(F.col("components") > 1)
    )
    candidates = materialize_as_parquet(
        skew_aware_join(labelled, multi_component_ranks, ["rank"])
    )
    partners = candidates.filter(F.col("component") != F.col("largest")).select(
        "rank",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        _partner_struct(F.col("component")).alias("partner"),
    )
    tiled = candidates.withColumn("tile", F.pmod("group", "tiles"))
    component = F.col("component")
    is_canonical = (component == F.col("largest")) | (
        component < F.col("partner.component")
    )
    return _filter_candidate_pairs(
        tiled.join(partners, ["rank", "tile"]).filter(is_canonical), similarity
    )


def _join_pair_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    other_contents = contents.toDF("other", "other_members", "other_content")
    joined = skew_aware_join(
        skew_aware_join(pairs, contents, ["group"]), other_contents, ["other"]
    )
    return joined.select("members", "content", "other_members", "other_content")


def _open(pairs: DataFrame, contents: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify candidate group pairs, emitting an edge between leaders if any two members match."""
    pair_contents = _join_pair_contents(
        pairs, contents.withColumn("members", F.slice("members", 1, 1))
    )
    return map_rows(
        pair_contents,
        partial(_match_leaders, similarity),
        "node bigint, neighbour bigint",
    )


def _match_leaders(similarity: Similarity, pairs: Iterable[tuple]) -> Iterator[tuple]:
    for (leader,), content, (other_leader,), other_content in pairs:
        if any(
            ShingleGroup(**content).links(ShingleGroup(**other_content), similarity)
        ):
            yield leader, other_leader


def _match_members(similarity: Similarity, pairs: Iterable[tuple]) -> Iterator[tuple]:
    for ids, content, other_ids, other_content in pairs:
        matches = ShingleGroup(**content).links(
            ShingleGroup(**other_content), similarity
        )
        for row, other_row, jaccard in matches:
            yield *sorted((ids[row], other_ids[other_row])), jaccard
