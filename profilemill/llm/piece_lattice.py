"""SentencePiece encoding using a join-based lattice, and the corresponding decoding.

Each distinct word in the corpus is exploded into its substrings, which are joined to the vocabulary table. The
matches are grouped by word, and the Viterbi algorithm runs over them with ``aggregate``.

A byte-pair encoding (BPE) model has no probabilities to sum: it repeatedly applies the best-ranked merge. This yields
the segmentation whose merges, sorted best first, come first lexicographically. A path's score is therefore its sorted
array of merges, extending a path is a union, and the best path has exactly the ids the sentencepiece library returns.

``aggregate`` is interpreted while joins use codegen, so joins first prune the edges that cannot be on the best path.

Long words, such as separator lines or DNA sequences, are matched in segments that are then folded in order. The state
carried between segments holds the best paths to the last few positions, with their shared merges and id prefix removed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_insert,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    desc,
    element_at,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    ltrim,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from profilemill.llm.arrays import Ragged
from profilemill.llm.corpus import (
    make_arrow_udf,
    left_join_replacing_columns,
    limit_arrow_batch_size,
    unique_column_name,
)
from profilemill.llm.piece_model import START_STEP, PieceModel, split_words
from profilemill.operators.skew import lookup_join
from profilemill.session import Scratch, materialize

_WORDS_PER_TASK = 70_000
_SEGMENT_CHARS = 64
_PATHS_TYPE = "array<struct<merges: array<long>, ids: string>>"
# Within a segment, each edge is bit-packed into a long: end, start, and id + 1 (0 if it has no id).
_PLACE_BITS, _ID_BITS = 12, 24


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` for each distinct ``word``. Input already partitioned by word is not shuffled.

    The cost is quadratic in word length. :func:`segment_long_words` returns the same ids in linear time.
    """
    shift = (col("start") * START_STEP).cast("long").alias("shift")
    edge = struct("end", "start", shift, "id", "merges")
    lattices = (
        lattice_edges(words, model)
        .groupBy(*words.columns)
        .agg(collect_list(edge).alias("edges"))
    )
    paths = aggregate(
        sort_array("edges"), _initial_paths(), _viterbi_step(col("word"), model)
    )
    return lattices.select(
        *words.columns, _parse_ids(element_at(paths, -1)["ids"]).alias("ids")
    )


def segment_long_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` for each distinct ``word``, supporting words of any length."""
    # Edges ending in a segment, and their pruning checks, need this much lookbehind and two characters of lookahead.
    lookbehind = max(map(len, model.ids)) + 2
    size = max(_SEGMENT_CHARS, lookbehind)
    keyed = words.withColumn("digest", unhex(sha2("word", 256)))

    def add_context(part: Column, index: Column) -> Column:
        prefix = right(get("parts", index - 1), lit(lookbehind))
        suffix = left(get("parts", index + 1), lit(2))
        offset = when(index > 0, lookbehind).otherwise(0)
        return struct(
            index * size - offset,
            offset,
            offset + length(part),
            concat_ws("", prefix, part, suffix),
        )

    parts = keyed.select(
        "digest",
        regexp_extract_all("word", lit(f"(?s).{{1,{size}}}"), 0).alias("parts"),
    )
    segment_cols = inline(transform("parts", add_context)).alias(
        "origin", "first", "last", "word"
    )
    segments = parts.select("digest", segment_cols)
    edges = lattice_edges(segments, model).where(
        (col("end") > col("first")) & (col("end") <= col("last"))
    )
    packed_span = shiftleft(col("end").cast("long"), _PLACE_BITS) + col("start")
    packed_edge = shiftleft(packed_span, _ID_BITS) + coalesce(
        col("id").cast("int") + 1, lit(0)
    )
    lattices = edges.groupBy(*segments.columns).agg(
        sort_array(collect_list(packed_edge)).alias("edges")
    )
    sorted_segments = sort_array(
        collect_list(struct("origin", "last", "word", "edges"))
    )
    segments_by_word = lattices.groupBy("digest").agg(sorted_segments.alias("segments"))
    ids = _fold_segments(col("segments"), lookbehind, model)
    return keyed.join(
        segments_by_word.select("digest", ids.alias("ids")), "digest"
    ).drop("digest")


def _viterbi_step(
    word: Column, model: PieceModel
) -> Callable[[Column, Column], Column]:
    def relax_edge(paths: Column, edge: Column) -> Column:
        """Update the best path to the end position of ``edge``.

        ``paths[i]`` is the best path so far over ``i`` characters. If there is none, the entry or its fields are null.
        A path's ids are stored as a string because appending to a string is much cheaper than appending to an array.
        """
        prev_path = get(paths, edge["start"])
        end = edge["end"]
        hex_bytes = regexp_extract_all(F.hex(substring(word, end, 1)), lit(".."), 0)
        byte_ids = transform(
            hex_bytes,
            lambda byte: format_string(
                " %d", conv(byte, 16, 10).cast("int") + model.first_byte_id
            ),
        )
        shifted_merges = transform(edge["merges"], lambda merge: merge - edge["shift"])
        merges = when(end - edge["start"] == 1, prev_path["merges"]).otherwise(
            sort_array(concat(prev_path["merges"], shifted_merges), asc=False)
        )
        path = _make_path(
            merges,
            concat(prev_path["ids"], coalesce(edge["id"], array_join(byte_ids, ""))),
        )
        return array_insert(
            F.slice(paths, 1, end), end + 1, greatest(get(paths, end), path)
        )

    return relax_edge


def _fold_segments(segments: Column, lookbehind: int, model: PieceModel) -> Column:
    """Run Viterbi across a word's segments and return its piece ids.

    The state holds ``settled``, the id prefix shared by all candidate paths, and ``paths``, their remaining suffixes.
    """
    pieces = model.table()
    merge_map = dict(zip(pieces["id"].to_pylist(), pieces["merges"].to_pylist()))
    # Spark constant-folds the split.
    merges = split(
        lit(
            ",".join(
                " ".join(map(str, merge_map.get(i, ())))
                for i in range(len(model.surfaces))
            )
        ),
        ",",
    )

    def process_segment(state: Column, segment: Column) -> Column:
        def unpack_edge(edge: Column) -> Column:
            start = shiftright(edge, _ID_BITS).bitwiseAND(2**_PLACE_BITS - 1)
            piece_id = nullif(edge.bitwiseAND(2**_ID_BITS - 1), lit(0)).cast("int") - 1
            return struct(
                shiftright(edge, _ID_BITS + _PLACE_BITS).cast("int").alias("end"),
                start.cast("int").alias("start"),
                ((segment["origin"] + start) * START_STEP).alias("shift"),
                concat(lit(" "), piece_id.cast("string")).alias("id"),
                array_remove(split(get(merges, piece_id), " "), "")
                .cast("array<long>")
                .alias("merges"),
            )

        def get_trailing_paths(paths: Column) -> Column:
            return transform(
                sequence(segment["last"] - lookbehind, segment["last"]),
                lambda end: get(paths, end),
            )

        edges = transform(segment["edges"], unpack_edge)
        step = _viterbi_step(segment["word"], model)
        return aggregate(
            array(aggregate(edges, state["paths"], step, get_trailing_paths)),
            state,
            _commit_common_prefix,
        )

    initial = struct(lit("").alias("settled"), _initial_paths().alias("paths"))
    ids = aggregate(
        segments,
        initial,
        process_segment,
        lambda acc: concat(acc["settled"], acc["paths"][lookbehind]["ids"]),
    )
    return _parse_ids(ids)


def _commit_common_prefix(state: Column, paths: Column) -> Column:
    """Move the paths' common id prefix to ``settled`` and drop their shared merges.

    Paths are compared only by the merges in which they differ, so dropping shared merges does not affect the result.
    """
    reachable = F.filter(paths, lambda path: path["ids"].isNotNull())
    shared = aggregate(
        reachable["merges"],
        get(reachable["merges"], 0),
        lambda acc, x: array_intersect(acc, x),
    )
    min_chars, max_chars = (
        split(agg_fn(reachable["ids"]), "") for agg_fn in (array_min, array_max)
    )
    char_matches = array_append(
        zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b)), False
    )

    def commit(acc: Column, common: Column) -> Column:
        suffixes = transform(
            paths,
            lambda path: _make_path(
                array_except(path["merges"], common["merges"]),
                substr(path["ids"], common["rest"]),
            ),
        )
        committed_ids = concat(
            acc["settled"], substring(array_min(paths["ids"]), 1, common["rest"] - 1)
        )
        return struct(committed_ids.alias("settled"), suffixes.alias("paths"))

    common = struct(
        shared.alias("merges"),
        array_position(char_matches, False).cast("int").alias("rest"),
    )
    return aggregate(array(common), state, commit)


def lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the candidate edges for each ``word``: pieces and single characters spanning ``start`` to ``end``.

    Two adjacent characters that form a piece are merged unless a merge of equal or better rank consumes one first.
    An edge is therefore pruned if the pair crossing one of its boundaries outranks both the edge's own merge at that
    boundary and every merge that could consume the character outside it.
    """
    spark = words.sparkSession
    # Both tables are safe to broadcast because their size is fixed by the model file.
    pieces = broadcast(
        spark.createDataFrame(model.table()).withColumn(
            "id", format_string(" %d", "id")
        )
    )
    pairs = spark.createDataFrame(model.pairs())

    def join_pair(df: DataFrame, position: Column, **fields: str) -> DataFrame:
        """Left join the character pair at 1-based ``position``. ``fields`` maps output names to pair columns."""
        pair = when(position > 0, substring("word", position, 2))
        ranks = broadcast(
            pairs.select(
                "pair", *(col(field).alias(name) for name, field in fields.items())
            )
        )
        return df.withColumn("pair", pair).join(ranks, "pair", "left").drop("pair")

    def can_split(crossing_col: str, *competing_cols: str) -> Column:
        return col(crossing_col).isNull() | coalesce(
            least(*competing_cols) <= col(crossing_col), lit(False)
        )

    start, end = col("start"), col("end")
    ends = words.withColumn("end", explode(sequence(lit(1), length("word"))))
    ends = join_pair(
        join_pair(ends, end, across_end="rank"), end + 1, after_end="opening"
    )
    ends = join_pair(ends, end - 1, before_end="closing", longest="longest")
    ends = ends.where(can_split("across_end", "before_end", "after_end"))
    min_start = greatest(end - coalesce("longest", lit(1)), lit(0))
    spans = ends.withColumn("start", explode(sequence(min_start, end - 1, lit(1))))
    matches = spans.withColumn("piece", substring("word", start + 1, end - start)).join(
        pieces, "piece", "left"
    )
    edges = matches.where(
        (col("id").isNotNull() | (end - start == 1))
        & can_split("across_end", "last_bound", "after_end")
    )
    edges = join_pair(
        join_pair(edges, start, across_start="rank"), start - 1, before_start="closing"
    )
    edges = edges.where(can_split("across_start", "first_bound", "before_start"))
    return edges.select(*words.columns, "start", "end", "id", "merges")


def encode_pieces(
    docs: DataFrame, model: PieceModel, broadcast_words: int = 500_000
) -> DataFrame:
    """Replace each document's ``text`` with its ``piece_ids``: null for null text, an empty array for empty text.

    Each distinct word is segmented once. Up to ``broadcast_words`` of the most frequent short words are sent to all
    tasks, and the remaining words are looked up with a join. Duplicate rows get identical ids, ``doc_id`` is only used
    to distribute work, and an existing ``piece_ids`` column is overwritten. Invalid UTF-8 is read as U+FFFD. The ids
    match the sentencepiece library's for texts and words of any length, with ties going to the leftmost merge. Empty
    input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    joinable = model.joinable
    text = make_valid_utf8("text")
    join_key = xxhash64("doc_id", "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(
                pc.value_counts(split_words(batch["text"], joinable)[0])
            )

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = split_words(batch["text"], joinable)
            rare_indices = pc.indices_nonzero(pc.invert(pc.is_in(words, common_words)))
            doc_indices = (
                np.searchsorted(
                    offsets, rare_indices.to_numpy().astype(np.int64), "right"
                )
                - 1
            )
            yield pa.record_batch(
                [batch["key"].take(doc_indices), words.take(rare_indices)],
                ["key", "word"],
            )

    def assemble_ids(compressed: pa.Array, rare_entries: pa.Array) -> pa.Array:
        words, offsets = split_words(_decompress_texts(compressed), joinable)
        entries = rare_entries.flatten()
        indices = pc.index_in(
            words, pa.concat_arrays([common_words, entries.field("word")])
        )
        ids = Ragged.joined([common_ids, Ragged.of_lists(entries.field("ids"))])
        return ids.take(indices).grouped(offsets).to_lists(null=compressed.is_null())

    with Scratch(spark) as scratch:
        batch_counts = docs.select(text.alias("text")).mapInArrow(
            count_words, "values string, counts long"
        )
        counts = scratch.keep(
            batch_counts.groupBy(col("values").alias("word")).agg(
                F.sum("counts").alias("n")
            )
        )
        num_tasks = max(
            spark.sparkContext.defaultParallelism, counts.count() // _WORDS_PER_TASK
        )
        is_short = length("word") <= _SEGMENT_CHARS
        lexicon = scratch.keep(
            segment_words(counts.where(is_short).repartition(num_tasks, "word"), model)
        )
        if not (long_words := counts.where(~is_short)).isEmpty():
            lexicon = lexicon.unionByName(
                scratch.keep(
                    segment_long_words(long_words.repartition(num_tasks, "word"), model)
                )
            )

        is_common = _top_words_filter(counts, broadcast_words) & is_short
        common_lexicon = lexicon.where(is_common).select("word", "ids").toArrow()
        common_words = common_lexicon["word"].combine_chunks()
        common_ids = Ragged.of_lists(common_lexicon["ids"].combine_chunks())

        rare_words = docs.select(join_key.alias("key"), text.alias("text")).mapInArrow(
            find_rare_words, "key long, word string"
        )
        matched = lookup_join(
            scratch.keep(rare_words),
            lexicon.where(~is_common).select("word", "ids"),
            ["word"],
        )
        rare_col = unique_column_name(docs, "rare")
        rare_by_doc = materialize(
            matched.groupBy("key").agg(
                collect_set(struct("word", "ids")).alias(rare_col)
            )
        )

    # Joining to the rare words shuffles the texts, and zstd compresses them better than the shuffle codec does.
    keyed = docs.withColumns(
        {
            "piece_ids": join_key,
            "text": make_arrow_udf(spark, _compress_texts, "binary")(text),
        }
    )
    ids = make_arrow_udf(spark, assemble_ids, "array<int>")("text", rare_col)
    return (
        left_join_replacing_columns(keyed, col("piece_ids"), rare_by_doc)
        .withColumn("piece_ids", ids)
        .drop("text", rare_col)
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``text`` column, without a shuffle or a Python worker.

    This is the inverse of :func:`encode_pieces`, except that SentencePiece treats its whitespace marker, U+2581, as a
    space. A null array decodes to null. Control ids produce no text, null or out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 becomes U+FFFD. An existing ``text`` column is overwritten. Rows of any length are
    decoded independently, so duplicates are preserved and empty input returns an empty DataFrame.
    """
    # A piece can be a partial character, so pieces are concatenated as hex. Spark constant-folds the split.
    surfaces = split(lit(",".join(surface.hex() for surface in model.surfaces)), ",")
    pieces = transform("piece_ids", lambda piece_id: get(surfaces, piece_id))
    decoded_bytes = unhex(
        array_join(pieces, "", model.surfaces[model.unknown_id].hex())
    )
    # Strip the leading space at the byte level to avoid scanning the characters.
    start = when(substring("text", 1, 1) == lit(b" "), 2).otherwise(1)
    text = make_valid_utf8(substr("text", start).cast("string"))
    return encoded.withColumn("text", decoded_bytes).withColumn("text", text)


def _make_path(merges: Column, ids: Column) -> Column:
    return struct(merges.alias("merges"), ids.alias("ids"))


def _initial_paths() -> Column:
    return array(_make_path(array(), lit(""))).cast(_PATHS_TYPE)


def _parse_ids(ids: Column) -> Column:
    return split(ltrim(ids), " ").cast("array<int>")


def _top_words_filter(counts: DataFrame, limit: int) -> Column:
    """Return a predicate on the count ``n`` that selects at most ``limit`` of the most frequent words.

    The threshold comes from a log-scale histogram with at most a few hundred buckets.
    """
    bucket = floor(4 * log2("n"))
    for row in (
        counts.groupBy(bucket.alias("band")).count().orderBy(desc("band")).collect()
    ):
        limit -= row["count"]
        if limit < 0:
            return bucket > row["band"]
    return lit(True)


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [text and compress(text) for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )


def _decompress_texts(compressed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [data and decompress(data) for data in compressed.to_pylist()], pa.binary()
    ).view(pa.string())
