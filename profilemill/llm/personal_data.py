"""Detect and redact personal data (PII) with bootstrapped pattern extraction, using only DataFrame functions.

Emails, IP addresses, card numbers and phone numbers are matched by regex and serve as seeds. The one or two words
before a mention form a context pattern. Patterns and values form a bipartite graph that is scored iteratively,
following DIPRE (Brin, 1998) and Espresso (Pantel and Pennacchiotti, 2006): a pattern's reliability is the fraction of
its occurrences in the corpus that are followed by a known value, and identifiers following a reliable pattern become
known values. For example, "reach me at" discovers new handles and account numbers, while "the" is too unreliable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    lag,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from profilemill.llm.corpus import left_join_replacing_columns, with_struct_fields
from profilemill.operators.skew import lookup_join
from profilemill.session import Scratch, materialize

SEED_KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "identifier"
KINDS = (*SEED_KINDS, IDENTIFIER)

# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time linear and avoid
# stack overflows on long runs.
_PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    IDENTIFIER: r"(?<![\p{L}\p{N}_.@/+-])(?=[\p{L}_./+-]*+[0-9@])[\p{L}\p{N}_.@/+-]{5,}[\p{L}\p{N}]",
}
_PII_PREFILTER = "[0-9@]"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_CONTEXT_PATTERN = r"(?:(\p{L}++)[^\p{L}]++)?(\p{L}++)[^\p{L}\p{N}]{1,6}\z"
_CONTEXT_CHARS = 80
# The Bloom filter holds at most 2 ** _FILTER_BITS 64-bit words, regardless of the number of patterns.
_FILTER_BITS = 19


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.5, min_support: int = 3
) -> DataFrame:
    """Detect PII in each row's full ``text`` and add the ``pii_spans`` and ``redacted`` columns.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``confidence`` (1 for seeds).
    Spans are sorted by start, then in ``KINDS`` order; seeds of different kinds may overlap. A pattern must precede at
    least ``min_support`` distinct known values and reach ``min_confidence``. Discovered values are flagged wherever
    they appear as standalone tokens. ``redacted`` replaces each group of overlapping spans with a placeholder such as
    ``<EMAIL>``.

    Null text has no spans and stays null. Run time is linear in text length. Duplicate rows get the same spans, empty
    input returns an empty DataFrame, and existing columns with the output names are overwritten.
    """
    join_key = struct("doc_id", xxhash64("text").alias("content"))
    with Scratch(docs.sparkSession) as scratch:
        mentions_df = scratch.keep(
            _mentions(docs.select(join_key.alias("key"), "text"))
        )
        known_df = _bootstrap_pii_values(
            docs, mentions_df, min_confidence, min_support, scratch
        )

        seeds_df = mentions_df.where(col("kind") != IDENTIFIER).withColumn(
            "confidence", lit(1.0)
        )
        spans = seeds_df.unionByName(
            lookup_join(
                mentions_df.where(col("kind") == IDENTIFIER), known_df, ["value"]
            )
        )
        kind_order = array_position(lit(list(KINDS)), col("kind"))
        preceding_window = (
            Window.partitionBy("key")
            .orderBy("start", kind_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = spans.withColumn(
            "covered", coalesce(F.max("end_byte").over(preceding_window), lit(0))
        )
        fields = ("kind", "end", "confidence", "start_byte", "end_byte", "covered")
        span_list = collect_list(struct("start", kind_order.alias("order"), *fields))
        doc_spans_df = materialize(
            spans.groupBy("key").agg(sort_array(span_list).alias("pii_spans"))
        )

    spans = coalesce("pii_spans", array())
    output_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "confidence"))
        ),
    )
    return with_struct_fields(
        left_join_replacing_columns(docs, join_key, doc_spans_df),
        struct(output_spans.alias("pii_spans"), _redact_spans(spans).alias("redacted")),
    )


def redact_personal_data(
    docs: DataFrame, min_confidence: float = 0.5, min_support: int = 3
) -> DataFrame:
    """Redact PII in ``text`` and recompute ``n_chars`` if present, preserving all rows and other columns."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return (
        find_personal_data(packed_df, min_confidence, min_support)
        .select(row.alias("row"))
        .select("row.*")
    )


def _mentions(docs: DataFrame) -> DataFrame:
    """Extract all seeds and all identifiers that do not overlap a seed, with their offsets and context ``patterns``."""
    matches_by_kind = [
        struct(lit(kind), regexp_extract_all("text", lit(regex), 0))
        for kind, regex in _PII_PATTERNS.items()
    ]
    candidates_df = docs.where(col("text").rlike(_PII_PREFILTER)).withColumn(
        "text", make_valid_utf8("text")
    )
    extracted_df = candidates_df.select(
        "*", inline(array(matches_by_kind)).alias("kind", "values")
    )
    gaps = coalesce(
        *(
            when(col("kind") == kind, split("text", regex))
            for kind, regex in _PII_PATTERNS.items()
        )
    )
    pairs = arrays_zip(
        F.slice(gaps, 1, size("values")).alias("gap"), col("values").alias("value")
    )
    matches_df = extracted_df.where(size("values") > 0).select(
        "key", "kind", posexplode(pairs).alias("number", "match")
    )
    matches_df = matches_df.select(
        "key",
        "kind",
        "number",
        "match.value",
        (length("match.gap") + length("match.value")).alias("advance"),
        (octet_length("match.gap") + octet_length("match.value")).alias("bytes"),
        right("match.gap", lit(_CONTEXT_CHARS)).alias("tail"),
    )

    match_window = Window.partitionBy("key", "kind").orderBy("number")
    preceding_text = concat_ws(
        "", lag("tail").over(match_window), lag("value").over(match_window), "tail"
    )
    offsets_df = (
        matches_df.repartition("key")
        .distinct()
        .withColumns(
            {
                "end": F.sum("advance").over(match_window),
                "end_byte": F.sum("bytes").over(match_window).cast("int"),
                "before": preceding_text,
            }
        )
    )
    valid_df = offsets_df.where(_is_valid(col("kind"), col("value"))).withColumn(
        "start", col("end") - length("value")
    )

    is_seed = col("kind") != IDENTIFIER
    # Sort each identifier after every seed that starts before the identifier ends.
    overlap_window = Window.partitionBy("key").orderBy(
        when(is_seed, col("start")).otherwise(col("end") - 0.5)
    )
    max_seed_end = coalesce(
        F.max(when(is_seed, col("end"))).over(overlap_window), lit(0)
    )
    mentions_df = valid_df.withColumn("seeded_to", max_seed_end).where(
        is_seed | (col("seeded_to") <= col("start"))
    )

    context = lower(right("before", lit(_CONTEXT_CHARS)))
    previous_word, word = (
        regexp_extract(context, _CONTEXT_PATTERN, group) for group in (1, 2)
    )
    start_byte = (col("end_byte") - octet_length("value")).alias("start_byte")
    patterns = array_compact(_hash_context_patterns(previous_word, word)).alias(
        "patterns"
    )
    return mentions_df.select(
        "key", "kind", "start", "end", start_byte, "end_byte", "value", patterns
    )


def _hash_context_patterns(previous_word: Column, word: Column) -> Column:
    return array(
        when(word != "", xxhash64(word)),
        when(previous_word != "", xxhash64(previous_word, word)),
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    reversed_digits = transform(
        regexp_extract_all(reverse(digits), lit("."), 0),
        lambda digit: digit.cast("int"),
    )
    luhn_terms = transform(
        reversed_digits,
        lambda digit, idx: when(idx % 2 == 0, digit).otherwise(
            digit * 2 - 9 * (digit > 4).cast("int")
        ),
    )
    passes_luhn = (
        aggregate(luhn_terms, lit(0), lambda acc, digit: acc + digit) % 10 == 0
    )
    return (
        when(
            kind == "ip", value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")
        )
        .when(kind == "card", length(digits).between(12, 19) & passes_luhn)
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _bootstrap_pii_values(
    docs: DataFrame,
    mentions_df: DataFrame,
    min_confidence: float,
    min_support: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each seed or discovered ``value`` with its ``confidence``, iterating until no new values are found."""
    seeds_df = mentions_df.where(col("kind") != IDENTIFIER).select("value").distinct()
    known_df = scratch.keep(seeds_df.withColumn("confidence", lit(1.0)))
    edges_df = scratch.keep(
        mentions_df.select(explode("patterns").alias("pattern"), "value")
        .groupBy("pattern", "value")
        .count()
    )
    candidate_patterns_df = (
        edges_df.groupBy("pattern")
        .count()
        .where(col("count") > min_support)
        .select("pattern")
    )
    occurrences_df = scratch.keep(
        _count_pattern_occurrences(docs, scratch.keep(candidate_patterns_df))
    )

    while True:
        pattern_stats_df = (
            lookup_join(edges_df, known_df, ["value"])
            .groupBy("pattern")
            .agg(
                F.sum(col("count") * col("confidence")).alias("hits"),
                count("*").alias("support"),
            )
        )
        supported_df = pattern_stats_df.where(col("support") >= min_support).join(
            occurrences_df, "pattern"
        )
        confidence = least(F.round(col("hits") / (col("occurrences") + 1), 9), lit(1.0))
        reliable_patterns_df = scratch.keep(
            supported_df.select("pattern", confidence.alias("confidence")).where(
                col("confidence") >= min_confidence
            )
        )
        if reliable_patterns_df.isEmpty():
            return known_df
        candidate_values_df = (
            lookup_join(edges_df, reliable_patterns_df, ["pattern"])
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        new_values_df = scratch.keep(
            candidate_values_df.join(known_df, "value", "left_anti")
        )
        if new_values_df.isEmpty():
            return known_df
        known_df = known_df.unionByName(new_values_df)


def _count_pattern_occurrences(docs: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Count each pattern's occurrences across the corpus, regardless of what follows it.

    The corpus is scanned once. A fixed-size blocked Bloom filter drops most non-matching n-grams before aggregation,
    and the final semi join removes its false positives.
    """
    pattern = col("pattern")
    block_idx = shiftrightunsigned(pattern, 64 - _FILTER_BITS).alias("filter_word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(pattern, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter_df = broadcast(
        patterns_df.groupBy(block_idx).agg(bit_or(bitmask).alias("filter_bits"))
    )

    words_df = docs.select(split(lower("text"), r"[^\p{L}]+").alias("words"))
    exploded_df = words_df.select("words", posexplode("words").alias("number", "word"))
    ngrams_df = exploded_df.select(
        explode(
            _hash_context_patterns(get("words", col("number") - 1), col("word"))
        ).alias("pattern")
    )
    probed_df = ngrams_df.select(pattern, block_idx).join(
        bloom_filter_df, "filter_word"
    )
    candidates_df = probed_df.where(bitmask.bitwiseAND(col("filter_bits")) == bitmask)
    return (
        candidates_df.groupBy(pattern)
        .agg(count("*").alias("occurrences"))
        .join(patterns_df, "pattern", "left_semi")
    )


def _redact_spans(spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    Slices by byte offset, because locating a character offset requires a scan from the start of the string.
    """

    def redact_bytes(text_bytes: Column) -> Column:
        def build_segment(span: Column) -> Column:
            gap = substring(
                text_bytes, span["covered"] + 1, span["start_byte"] - span["covered"]
            ).cast("string")
            segment = concat(gap, lit("<"), upper(span["kind"]), lit(">"))
            return when(span["start_byte"] >= span["covered"], segment)

        suffix = substr(text_bytes, array_max(spans["end_byte"]) + 1).cast("string")
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    # Wrap the bytes in a single-element array so they are computed once per row rather than once per span.
    redacted = transform(array(make_valid_utf8("text").cast("binary")), redact_bytes)[0]
    return when(size(spans) > 0, redacted).otherwise(col("text"))
