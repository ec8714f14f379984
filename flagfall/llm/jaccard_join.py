"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

Documents with identical shingle sets are represented by the one with the smallest id. The representatives are
partitioned into size-bounded shards that tend to co-locate similar documents. Each shard is searched with DivideSkip:
first with its own documents as queries, then with probes from other shards. Two similar sets must share one of their
rarest shingles (prefix filtering), so a document only probes shards that contain a shingle from its prefix.

Finding groups takes far fewer comparisons than finding all pairs, because documents that are already connected are
not compared again. This keeps the work linear in the size of a near-duplicate group. Only a document that falls just
below the threshold for a group has to probe all of that group's shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from flagfall.functions import Sql, aliased_columns
from flagfall.llm.divide_skip import InvertedIndex
from flagfall.llm.documents import semi_join_documents, anti_join_documents
from flagfall.llm.shared_shingles import shared_shingles
from flagfall.llm.workers import from_lists
from flagfall.operators.dedup import SurvivorshipRule, keep_best
from flagfall.operators.graphs import connected_components
from flagfall.operators.joins import join_lookup, join_lookup_salted
from flagfall.operators.shapes import empty_frame
from flagfall.runtime.scratch import release_shuffles, materialize

# Target weight of a shard and of each batch of probes. A document's weight is its shingle count plus a fixed
# overhead, which bounds both posting list length and task memory.
SHARD_WEIGHT = 250_000
DOCUMENT_WEIGHT = 2_000

_LINK_COLUMNS = ("doc_id", "other_id", "intersection_size", "union_size")
_LINKS_SCHEMA = ", ".join(f"{name} long" for name in _LINK_COLUMNS)


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    ASCII letters are lower-cased, and words are split on ASCII whitespace. A text with fewer than ``width`` words
    forms a single shingle. Null texts, texts without words and rows with a null id never match. Repeated rows count
    as duplicates of each other, and different texts with the same id share their matches. Texts are never truncated,
    and empty input produces empty results.
    """

    def __init__(
        self, docs: DataFrame, width: int = 5, similarity: float = 0.75
    ) -> None:
        if width < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "shingles need at least one word, and the similarity must lie in (0, 1]"
            )
        self._similarity = Fraction(similarity).limit_denominator(1_000_000)
        self._unconnected = empty_frame(
            docs.sparkSession, {"node": "bigint", "root": "bigint"}
        )
        self._sets = materialize(shared_shingles(docs, width, self._similarity))
        release_shuffles(docs.sparkSession)
        self._index = materialize(self._deal_into_shards())
        self._crossings = materialize(self._find_crossings())

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` (smallest connected id) per row."""
        roots = _merge_components(
            self._unconnected, self._search_at_home(spanning=True)
        )
        for route in (self._route_leaders, self._route_outsiders):
            probes = route(_with_component(self._crossings, roots))
            roots = _merge_components(
                roots, self._search_abroad(probes, roots, spanning=True)
            )
        return self._spread_to_copies(
            _with_component(self._index, roots), "component", "component_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching representative pairs: ``doc_id``, a larger ``other_id`` and their exact ``jaccard``."""
        postings = _with_component(self._crossings, self._unconnected)
        cross_shard_pairs = self._search_abroad(
            self._route(postings, postings, "shard < host"),
            self._unconnected,
            spanning=False,
        )
        return cross_shard_pairs.union(self._search_at_home(spanning=False)).selectExpr(
            "least(doc_id, other_id) AS doc_id",
            "greatest(doc_id, other_id) AS other_id",
            "intersection_size / union_size AS jaccard",
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``representative_id`` per row.

        The representative is the smallest id with the same shingle set.
        """
        return self._spread_to_copies(self._index, "doc_id", "representative_id")

    def _deal_into_shards(self) -> DataFrame:
        """Assign representatives to shards by their minimum shingle hash, which similar sets tend to share."""
        candidates = self._sets.filter("size(shingles) > 0").drop("text_hash")
        representatives = keep_best(
            candidates, SurvivorshipRule(["digest"], ["doc_id"])
        )
        anchor_expr = "array_min(shingles) AS anchor"
        distinct_sets = candidates.selectExpr("digest", "size", anchor_expr).distinct()
        anchors = materialize(
            distinct_sets.groupBy("anchor").agg(
                *aliased_columns(parts=_estimate_shard_count())
            )
        )
        (num_shards,) = anchors.selectExpr("coalesce(ceil(sum(parts)), 1)").first()
        joined = join_lookup_salted(
            representatives.selectExpr("*", anchor_expr), anchors, ["anchor"], "doc_id"
        )
        shard_expr = f"pmod(xxhash64(anchor, pmod(xxhash64(digest), ceil(parts))), {num_shards}) AS shard"
        return joined.selectExpr(shard_expr, "doc_id", "digest", "size", "shingles")

    def _find_crossings(self) -> DataFrame:
        """Return the postings of every shingle that appears in document prefixes in more than one shard.

        ``reach`` is the document's maximum possible overlap with a set that has none of its rarer shingles.
        """
        numerator, denominator = self._similarity.as_integer_ratio()
        min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        prefix_expr = f"posexplode(slice(shingles, 1, int(size(shingles) - {min_overlap} + 1))) AS (place, shingle)"
        postings = self._index.selectExpr("*", "size(shingles) AS shared").selectExpr(
            "*", prefix_expr
        )
        postings = postings.selectExpr(
            "shingle", "shard", "doc_id", "size", "bigint(shared - place) AS reach"
        )
        shard_ranges = postings.groupBy("shingle").agg(
            *aliased_columns(first_shard="min(shard)", last_shard="max(shard)")
        )
        cross_shard_shingles = materialize(
            shard_ranges.filter("first_shard < last_shard").drop("last_shard")
        )
        return join_lookup_salted(
            postings, cross_shard_shingles, ["shingle"], "doc_id", "inner"
        )

    def _route_leaders(self, postings: DataFrame) -> DataFrame:
        """Route each component's root to one shard per shingle, as a cheap pass to merge fragments of large groups."""
        root_postings = postings.filter("doc_id = component AND shard != first_shard")
        return root_postings.selectExpr("doc_id", "size", "first_shard AS shard")

    def _route_outsiders(self, postings: DataFrame) -> DataFrame:
        """Route the documents outside each shingle's largest component.

        This pass is exact: if two unconnected documents share a shingle, at least one is outside that component.
        """
        component_sizes = postings.groupBy("shingle", "component").agg(
            *aliased_columns(count="count(*)", size="min(size)")
        )
        component_aggs = aliased_columns(
            largest="max_by(component, (count, component))", components="count(*)"
        )
        unresolved_shingles = (
            component_sizes.groupBy("shingle")
            .agg(*component_aggs, *aliased_columns(smallest_size="min(size)"))
            .filter("components > 1")
        )
        candidates = join_lookup_salted(
            postings, materialize(unresolved_shingles), ["shingle"], "doc_id", "inner"
        )
        probes = candidates.filter(
            f"component != largest AND {self._suffices('reach', 'size + smallest_size')}"
        )
        return self._route(probes, candidates, "shard != host")

    def _route(
        self, probes: DataFrame, postings: DataFrame, shard_condition: Sql
    ) -> DataFrame:
        """Route each probe to the shards where a document from another component could meet the threshold."""
        shard_aggs = aliased_columns(
            low="min(component)",
            high="max(component)",
            least_size="min(size)",
            most_reach="max(reach)",
        )
        shard_stats = materialize(
            postings.groupBy("shingle", col("shard").alias("host")).agg(*shard_aggs)
        )
        can_match = self._suffices("least(reach, most_reach)", "size + least_size")
        joined = join_lookup_salted(probes, shard_stats, ["shingle"], "doc_id", "inner")
        candidates = joined.filter(
            f"{shard_condition} AND {can_match} AND (low != component OR high != component)"
        )
        return candidates.selectExpr("doc_id", "size", "host AS shard")

    def _suffices(self, overlap: Sql, size_sum: Sql) -> Sql:
        """Build a SQL predicate for whether two sets with this overlap meet the similarity threshold."""
        numerator, denominator = self._similarity.as_integer_ratio()
        return f"{overlap} * {numerator + denominator} >= ({size_sum}) * {numerator}"

    def _search_at_home(self, spanning: bool) -> DataFrame:
        search = _ShardSearch(self._similarity, spanning)
        members = self._index.selectExpr(
            "shard", "doc_id", "size", "shingles", "doc_id AS component"
        )
        return members.groupBy("shard").applyInArrow(
            lambda shard: search.among(shard), _LINKS_SCHEMA
        )

    def _search_abroad(
        self, probes: DataFrame, roots: DataFrame, spanning: bool
    ) -> DataFrame:
        """Run the cross-shard probes. Hot shards are replicated, and each replica handles one batch (``wave``)."""
        search = _ShardSearch(self._similarity, spanning)
        probes = materialize(probes.distinct())
        batch_counts = materialize(
            probes.groupBy("shard").agg(
                *aliased_columns(waves=f"ceil({_estimate_shard_count()})")
            )
        )
        index = _with_component(self._index, roots).drop("digest")
        replicas = join_lookup(index, batch_counts, "shard", "inner").selectExpr(
            "*", "explode(sequence(0, waves - 1)) AS wave"
        )
        probes = join_lookup_salted(probes, batch_counts, ["shard"], "doc_id", "inner")
        probes = probes.selectExpr(
            "doc_id", "size", "shard AS host", "pmod(xxhash64(doc_id), waves) AS turn"
        )
        probe_docs = join_lookup(
            index.drop("shard"), probes, ["doc_id", "size"], "inner"
        )
        cogrouped = replicas.groupBy("shard", "wave").cogroup(
            materialize(probe_docs).groupBy("host", "turn")
        )
        return cogrouped.applyInArrow(
            lambda shard, probe_batch: search.between(shard, probe_batch), _LINKS_SCHEMA
        )

    def _spread_to_copies(
        self, representatives: DataFrame, value: str, name: str
    ) -> DataFrame:
        """Propagate each representative's value to its duplicates. Rows that cannot match get their own id."""
        rows = self._sets.selectExpr(
            "doc_id", "text_hash", "size AS n_shingles", "digest"
        )
        lookup = materialize(representatives.selectExpr("digest", f"{value} AS {name}"))
        matchable = join_lookup_salted(
            rows.filter("digest IS NOT NULL"), lookup, ["digest"], "doc_id"
        )
        return matchable.union(
            rows.filter("digest IS NULL").selectExpr("*", "doc_id")
        ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Keep only the smallest id of each ``JaccardJoin`` group, leaving all columns unchanged.

    Rows with the same id and text are deduplicated. Rows that match nothing are all kept.
    """
    groups = (
        JaccardJoin(docs, width, similarity)
        .groups()
        .filter("doc_id IS NOT NULL AND n_shingles > 0")
    )
    row_counts = groups.groupBy("doc_id", "text_hash", "component_id").count()
    duplicates = materialize(row_counts.filter("doc_id != component_id OR count > 1"))
    unique_docs = anti_join_documents(docs, duplicates)
    repeated_roots = duplicates.filter("doc_id = component_id")
    if repeated_roots.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, repeated_roots).dropDuplicates(["doc_id", "text"])
    )


def _estimate_shard_count() -> Sql:
    return f"sum(size + {DOCUMENT_WEIGHT}) / {SHARD_WEIGHT}"


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = join_lookup(rows, roots.toDF("doc_id", "component"), "doc_id")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Merge ``links`` into the existing components and return the ``root`` of every non-root ``node``."""
    edges = materialize(
        links.selectExpr(
            "greatest(doc_id, other_id) AS node", "least(doc_id, other_id) AS root"
        )
    )
    return (
        roots
        if edges.isEmpty()
        else connected_components(roots.union(edges), within=[])
    )


@dataclass
class _ShingleSets:
    """The documents of a shard or probe batch, stored as NumPy arrays."""

    ids: np.ndarray
    sizes: np.ndarray
    components: np.ndarray
    shingles: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        columns = (
            rows[name].to_numpy().copy() for name in ("doc_id", "size", "component")
        )
        return cls(*columns, from_lists(rows["shingles"].combine_chunks()))


@dataclass(frozen=True)
class _ShardSearch:
    """Similarity search over one shard, run within a single task.

    If ``spanning`` is set, it emits only component merges, linking each merged component to the smallest id.
    """

    similarity: Fraction
    spanning: bool

    def among(self, shard: pa.Table) -> pa.Table:
        members = _ShingleSets.of(shard)
        return self._report(members, members)

    def between(self, shard: pa.Table, probe_batch: pa.Table) -> pa.Table:
        return self._report(_ShingleSets.of(shard), _ShingleSets.of(probe_batch))

    def _report(self, members: _ShingleSets, queries: _ShingleSets) -> pa.Table:
        initial_components = [*members.components, *queries.components]
        links = list(self._links(members, queries))
        if self.spanning:
            assignments = set(
                zip(
                    initial_components,
                    [*members.components, *queries.components],
                    strict=True,
                )
            )
            links = [(old, new, None, None) for old, new in assignments if old != new]
        columns = {
            name: [link[i] for link in links] for i, name in enumerate(_LINK_COLUMNS)
        }
        return pa.table(
            columns, pa.schema((name, pa.int64()) for name in _LINK_COLUMNS)
        )

    def _links(
        self, members: _ShingleSets, queries: _ShingleSets
    ) -> Iterator[tuple[int, int, int, int]]:
        index = InvertedIndex(members.shingles)
        shared_counts = np.array([len(shingles) for shingles in members.shingles])
        numerator, denominator = self.similarity.as_integer_ratio()
        for query, shingles in enumerate(queries.shingles):
            size_sums = members.sizes + queries.sizes[query]
            min_overlaps = -(-size_sums * numerator // (numerator + denominator))
            is_candidate = (
                min_overlaps <= np.minimum(shared_counts, len(shingles))
            ) & (members.components != queries.components[query])
            if queries is members:
                is_candidate[:query] = False
            if not is_candidate.any():
                continue
            for member, overlap in index.search(
                shingles, int(min_overlaps[is_candidate].min()), is_candidate
            ):
                if overlap < min_overlaps[member]:
                    continue
                yield queries.ids[query], members.ids[member], overlap, size_sums[
                    member
                ] - overlap
                if self.spanning:
                    new_root, old_root = sorted(
                        (queries.components[query], members.components[member])
                    )
                    for components in (members.components, queries.components):
                        components[components == old_root] = new_root
                    is_candidate &= members.components != new_root
