"""Queries that run each operator with its production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from profilemill.llm import (
    embedding_dedup,
    jaccard_join,
    language_id,
    licence_scan,
    mixing,
    personal_data,
    piece_lattice,
    repeated_text,
    token_files,
    toxicity,
)
from profilemill.llm.corpus import in_fold, read_corpus, resolve_tokenizer_path
from profilemill.llm.licence_texts import FAMILY_PHRASES
from profilemill.llm.piece_model import PieceModel
from profilemill.session import materialize, work_folder

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = language_id.train_language_model(docs.where(~col("held_out")))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = materialize(
        mixing.with_word_count(read_corpus(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = col("copies") * col("size")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard similarity of at least 0.85."""
    return jaccard_join.cluster_similar_documents(
        read_corpus(spark, data_dir), width=4, threshold=0.85
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", xxhash64("text").alias("original")
    )
    decoded = piece_lattice.decode_pieces(
        piece_lattice.encode_pieces(docs, model), model
    )
    round_trip = xxhash64("text") == col("original")
    return decoded.select(
        "doc_id",
        size("piece_ids").alias("n_pieces"),
        "piece_ids",
        round_trip.alias("round_trip"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic, holding out a fifth of the labels from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by 200-byte substrings repeated in the corpus, and hash the rest."""
    cleaned = repeated_text.remove_repeated_text(
        read_corpus(spark, data_dir), length=200
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings that share a label and have a cosine similarity of at least 0.93."""
    grouped = embedding_dedup.group_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.93
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept", "recall")


def token_id_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read back each document's offset, length and checksum."""
    output_dir = work_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_corpus(spark, data_dir), tokenizer_path, output_dir, END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document: emails, IP addresses, card and phone numbers, and identifiers in similar contexts."""
    spans = col("pii_spans")
    seed_spans = F.filter(spans, lambda span: span["kind"] != personal_data.IDENTIFIER)
    other_kind_counts = [
        size(array_remove(spans["kind"], kind)) for kind in personal_data.SEED_KINDS
    ]
    return personal_data.find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            (size(spans) - other_count).cast("long").alias(f"n_{kind}")
            for kind, other_count in zip(personal_data.SEED_KINDS, other_kind_counts)
        ),
        sha2(_format_spans(seed_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate MIT, Apache and GNU licence mentions in each document, and list all licences it names or quotes."""
    base_mentions = F.filter(
        "licence_mentions", lambda mention: mention["phrase"].isin(*FAMILY_PHRASES)
    )
    return licence_scan.scan_licences(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_mentions).cast("long").alias("n_base"),
        array_min(base_mentions["start"]).alias("first_word"),
        array_max(base_mentions["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_mentions["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licences", ",").alias("labels"),
        col("licence_score").alias("score"),
        "licence_spans",
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
