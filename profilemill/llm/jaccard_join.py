"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles sorted by ascending frequency, two similar documents must share a shingle in their prefixes. Extending
both prefixes by ``m - 1`` shingles raises that to ``m`` matches. Each document uses the ``m`` that minimises its
estimated probe and verification cost, and a pair is verified only if its match count reaches the smaller ``m``.

Only connected components are needed, so large clusters are never expanded into all pairs. Identical sets are
deduplicated first. Each document is then compared with the leaders of its prefix shingles' posting lists, which
connects most of a cluster. The final step checks every remaining candidate pair that spans two components, so no
edge between components is missed. Where templated documents skew a posting list without being similar enough, that
step uses shingle combinations as join keys if they produce fewer pairs (:mod:`profilemill.llm.covering`).
"""

import logging
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from profilemill.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from profilemill.llm.corpus import (
    left_join_replacing_columns,
    with_component_ids,
    with_roots,
)
from profilemill.llm.covering import covering_keys
from profilemill.llm.shared_shingles import summarize_shared_shingles
from profilemill.operators.skew import lookup_join
from profilemill.session import Scratch, materialize

log = logging.getLogger(__name__)

_MAX_MATCHES = 8
_SHINGLES_VERIFIED_PER_PROBE = 8
_TILE_ROWS = 256
_SKEW_THRESHOLD = 64
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shared array<long>,"
    f" profile struct<prefix: int, matches: int, {', '.join(f'{name}: long' for name in _PARITY_COLUMNS)}>"
)


def cluster_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by similarity, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    Two rows are connected if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``
    (inclusive), and ``component_id`` is the minimum id in the connected component. Shingles are compared by 64-bit
    hash. A text shorter than ``width`` words is a single shingle. Null text or text without words has no shingles
    and matches nothing. Duplicate rows and null ids get no special treatment, and columns other than ``doc_id``
    and ``text`` are ignored. Texts are never truncated, and empty input yields empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)

    def summarize_batch(
        batch: pa.StructArray, shared: Ragged, counts: Ragged
    ) -> pa.Table:
        return _summarize_shingle_sets(batch, shared, counts, min_jaccard)

    with Scratch(docs.sparkSession) as scratch:
        summaries = scratch.keep(
            summarize_shared_shingles(docs, width, summarize_batch, _SHINGLE_SET_SCHEMA)
        )
        deduplicated = (
            summaries.where(col("shared").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_id"),
                *(
                    first(name).alias(name)
                    for name in ("n_shingles", "shared", "profile")
                ),
            )
        )
        sets = scratch.keep(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        postings = _build_postings(sets)

        edges = scratch.keep(
            _verify_candidate_pairs(
                _match_leaders(postings, min_jaccard), sets, min_jaccard, scratch
            )
        )
        nodes = scratch.keep(
            with_roots(sets.select("node", "digest", "first_id"), edges)
        )
        cross_component = scratch.keep(
            _get_cross_component_postings(
                postings.join(nodes.select("node", "root"), "node"), min_jaccard
            )
        )
        remaining_matches = _match_remaining_postings(
            _split_skewed_postings(cross_component, sets, min_jaccard, scratch),
            min_jaccard,
        )
        remaining_edges = scratch.keep(
            _verify_candidate_pairs(remaining_matches, sets, min_jaccard, scratch)
        )
        if not remaining_edges.isEmpty():
            root_edges = nodes.select(array("node", "root").alias("members"))
            nodes = scratch.keep(
                with_roots(nodes.drop("root"), root_edges.unionByName(remaining_edges))
            )

        components = with_component_ids(nodes).select(
            col("digest").alias("key"), "component_id"
        )
        clustered = left_join_replacing_columns(
            summaries.select("doc_id", "n_shingles", "digest"),
            col("digest"),
            components,
        )
        return materialize(
            clustered.select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per :func:`cluster_similar_documents` cluster: the one with the minimum id, with all its columns.

    A row with a null id is kept only if every id in its cluster is null.
    """
    clusters = cluster_similar_documents(docs, width, threshold)
    canonical_ids = clusters.where(
        col("doc_id").eqNullSafe(col("component_id"))
    ).select(struct("doc_id").alias("first"))
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("first")
    keyed = docs.select(join_key, struct("*").alias("row"))
    canonical_docs = keyed.join(canonical_ids, "first", "left_semi").withColumn(
        "digest", unhex(sha2("row.text", 256))
    )
    return canonical_docs.dropDuplicates(["first", "digest"]).select("row.*")


def choose_prefixes(
    sizes: np.ndarray, counts: Ragged, min_jaccard: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's prefix length, in shared shingles, and the number of matches that prefix requires.

    ``counts`` holds the corpus frequencies of the shared shingles in ascending order. Unshared shingles come first
    in the prefix but cannot match. The probe cost is the total length of the prefix's posting lists. A candidate has
    ``m`` matches, at least ``m - j`` of them outside the ``j`` longest lists, which bounds the number of candidates.
    """
    min_overlap = -(-sizes * min_jaccard.numerator // min_jaccard.denominator)
    min_lengths = counts.lengths - min_overlap + 1
    cumulative_probes = lengths_to_offsets(counts.values.astype(np.int64) - 1)
    starts = counts.offsets[:-1]

    extensions = np.arange(_MAX_MATCHES)
    lengths = np.clip(min_lengths[:, None] + extensions, 0, counts.lengths[:, None])
    probes = (
        cumulative_probes[starts[:, None] + lengths] - cumulative_probes[starts, None]
    )
    max_candidates = np.minimum.accumulate(probes / (extensions + 1), axis=1)
    costs = probes + max_candidates * (
        1 + counts.lengths[:, None] / _SHINGLES_VERIFIED_PER_PROBE
    )
    best_extension = np.where(extensions < min_overlap[:, None], costs, np.inf).argmin(
        axis=1
    )
    return (
        np.where((min_lengths > 0) & (sizes > 0), min_lengths + best_extension, 0),
        best_extension + 1,
    )


def _summarize_shingle_sets(
    docs: pa.StructArray, shared: Ragged, counts: Ragged, min_jaccard: Fraction
) -> pa.Table:
    """Append ``shared`` and ``profile``. ``shared`` is null for documents with too few shared shingles to match."""
    prefix_lengths, required_matches = choose_prefixes(
        docs.field("n_shingles").to_numpy(), counts, min_jaccard
    )
    lengths = np.where(prefix_lengths > 0, shared.lengths, 0)
    eligible = Ragged(
        shared.values[concat_ranges(shared.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )

    n_bits = 64 * len(_PARITY_COLUMNS)
    bucket_counts = np.bincount(
        eligible.row_numbers() * n_bits + eligible.values % n_bits,
        minlength=eligible.size * n_bits,
    )
    parity = np.packbits(bucket_counts & 1).view(np.int64).reshape(eligible.size, -1)
    profile = make_struct_array(
        prefix=prefix_lengths.astype(np.int32),
        matches=required_matches.astype(np.int32),
        **dict(zip(_PARITY_COLUMNS, parity.T)),
    )
    summaries = pa.Table.from_struct_array(docs).append_column(
        "shared", eligible.to_lists(null=lengths == 0)
    )
    return summaries.append_column("profile", profile)


def _build_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index with one row per prefix shingle. ``ahead`` counts this shingle and those after it."""
    prefix = posexplode(F.slice("shared", 1, col("profile.prefix"))).alias(
        "position", "shingle"
    )
    postings = sets.select(
        "node", "n_shingles", size("shared").alias("n_shared"), "profile.*", prefix
    )
    return postings.withColumn("ahead", col("n_shared") - col("position")).drop(
        "position", "prefix"
    )


def _min_overlap(size_a: Column, size_b: Column, min_jaccard: Fraction) -> Column:
    divisor = min_jaccard.numerator + min_jaccard.denominator
    return call_function(
        "div", (size_a + size_b) * min_jaccard.numerator + divisor - 1, lit(divisor)
    )


def _can_match(a: Column, b: Column, min_jaccard: Fraction) -> Column:
    """Check whether this shingle can be one of the first matches of two sets that meet the similarity threshold.

    Each differing bit in the parity masks implies at least one ``shared`` shingle that is in only one of the sets.
    """
    min_overlap = _min_overlap(a["n_shingles"], b["n_shingles"], min_jaccard)
    max_overlap = least(a["ahead"], b["ahead"]) + least(a["matches"], b["matches"]) - 1
    hamming_distance = reduce(
        add, (bit_count(a[name].bitwiseXOR(b[name])) for name in _PARITY_COLUMNS)
    )
    return (least(max_overlap, a["n_shared"], b["n_shared"]) >= min_overlap) & (
        a["n_shared"] + b["n_shared"] - hamming_distance >= 2 * min_overlap
    )


def _match_leaders(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each posting with its list's leader, the set with the lowest fraction of unshared shingles."""
    keyed = postings.select(
        "shingle",
        struct(*(name for name in postings.columns if name != "shingle")).alias("a"),
    )
    unshared_fraction = 1 - col("a.n_shared") / col("a.n_shingles")
    leaders = keyed.groupBy("shingle").agg(
        F.min(struct(unshared_fraction, "a"))["a"].alias("b"),
        count("*").alias("length"),
    )
    pairs = lookup_join(keyed, leaders.where(col("length") > 1), ["shingle"])
    return pairs.where(
        (col("a.node") != col("b.node")) & _can_match(col("a"), col("b"), min_jaccard)
    )


def _get_cross_component_postings(
    postings: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the postings of shingles that occur in more than one component.

    Add each posting list's most frequent component (``major``), the number of postings outside it (``crowd``) and the
    number of salt buckets (``tiles``). Drop postings with too few remaining shingles to match even the smallest set
    in their list.
    """
    component_stats = postings.groupBy("shingle", "root").agg(
        count("*").alias("count"), F.min("n_shingles").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("count", "root"))["root"].alias("major"),
        (F.sum("count") - F.max("count")).alias("crowd"),
        ceil(F.sum("count") / _TILE_ROWS).alias("tiles"),
        F.min("smallest").alias("smallest"),
    )
    enriched = lookup_join(postings, shingle_stats.where(col("crowd") > 0), ["shingle"])
    max_overlap = least(col("ahead") + col("matches") - 1, "n_shared")
    return enriched.where(
        max_overlap >= _min_overlap(col("n_shingles"), col("smallest"), min_jaccard)
    ).drop("smallest")


def _split_skewed_postings(
    postings: DataFrame, sets: DataFrame, min_jaccard: Fraction, scratch: Scratch
) -> DataFrame:
    """Re-key skewed posting lists on shingle combinations if that reduces the number of candidate pairs.

    No similar pair is lost: either all its matches are in non-skewed lists, or both its sets are in a skewed list.
    In the latter case they share a combination key, and a single match on it is sufficient.
    """
    is_skewed = col("crowd") > _SKEW_THRESHOLD
    skewed = postings.where(is_skewed)
    n_skewed_pairs = _count_candidate_pairs(skewed)
    if n_skewed_pairs <= _SKEW_THRESHOLD * skewed.count():
        return postings
    skewed_sets = (
        skewed.groupBy("node", "root")
        .agg(F.max("crowd").alias("crowd"))
        .join(sets, "node")
    )
    profile_cols = [
        size("shared").alias("n_shared"),
        *(f"profile.{word}" for word in _PARITY_COLUMNS),
    ]
    skewed_sets = scratch.keep(
        skewed_sets.select(
            "node", "root", "crowd", "n_shingles", "shared", *profile_cols
        )
    )
    keys = scratch.keep(
        covering_keys(skewed_sets, min_jaccard, scratch)
    ).withColumnRenamed("key", "shingle")
    rekeyed = scratch.keep(
        _get_cross_component_postings(
            keys.withColumns({"ahead": col("n_shared"), "matches": lit(1)}), min_jaccard
        )
    )
    n_rekeyed_pairs = _count_candidate_pairs(rekeyed)
    log.info(
        "crowded lists give %d pairs by single shingles and %d by combinations",
        n_skewed_pairs,
        n_rekeyed_pairs,
    )
    return (
        postings.where(~is_skewed).unionByName(rekeyed)
        if n_rekeyed_pairs < n_skewed_pairs
        else postings
    )


def _count_candidate_pairs(postings: DataFrame) -> int:
    """Count the pairs that :func:`_match_remaining_postings` would generate before filtering."""
    n_outside_major = count_if(col("root") != col("major")).cast("double")
    pair_counts = postings.groupBy("shingle").agg(
        (n_outside_major * count("*")).alias("pairs")
    )
    return int(pair_counts.agg(F.sum("pairs")).first()[0] or 0)


def _match_remaining_postings(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each posting outside the ``major`` component with postings from other components, using a salted join."""
    fields = struct(
        *(
            name
            for name in postings.columns
            if name not in ("shingle", "major", "crowd", "tiles")
        )
    )
    salted = postings.select(
        "shingle",
        pmod(xxhash64("node"), "tiles").alias("tile"),
        "major",
        fields.alias("b"),
    )
    replicated = postings.where(col("root") != col("major")).select(
        "shingle",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        fields.alias("a"),
    )
    is_canonical_order = (col("b.root") == col("major")) | (
        col("a.root") < col("b.root")
    )
    return replicated.join(salted, ["shingle", "tile"]).where(
        is_canonical_order & _can_match(col("a"), col("b"), min_jaccard)
    )


def _verify_candidate_pairs(
    matches: DataFrame, sets: DataFrame, min_jaccard: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the ``members`` of pairs that have enough prefix matches and whose full sets meet the threshold.

    A leader appears in one pair per member of its cluster, so these hot keys are salted across tasks.
    """
    pairs = matches.select(
        least("a.node", "b.node").alias("low"),
        greatest("a.node", "b.node").alias("high"),
        least("a.matches", "b.matches").alias("needed"),
        _min_overlap(col("a.n_shingles"), col("b.n_shingles"), min_jaccard).alias(
            "overlap"
        ),
    )
    match_counts = pairs.groupBy(*pairs.columns).count()
    candidates = scratch.keep(
        match_counts.where(col("count") >= col("needed")).select(
            "low", "high", "overlap"
        )
    )
    for side in ("low", "high"):
        full_sets = sets.select(
            col("node").alias(side), col("shared").alias(f"{side}_set")
        )
        candidates = lookup_join(candidates, full_sets, [side])
    is_similar = size(array_intersect("low_set", "high_set")) >= col("overlap")
    return candidates.where(is_similar).select(array("low", "high").alias("members"))
