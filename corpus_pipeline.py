"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet in the shared directory and read back
as the next stage's ``docs``, so losing an executor does not recompute earlier stages.

Every stage processes texts without truncation, passes extra columns through regardless of their names, and returns
empty output for empty input. Each stage's docstring describes how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from profilemill.llm import (
    jaccard_join,
    language_id,
    mixing,
    personal_data,
    piece_lattice,
)
from profilemill.llm.corpus import read_corpus, resolve_tokenizer_path
from profilemill.llm.piece_model import PieceModel
from profilemill.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from profilemill.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or match none of the corpus's labeled languages.

    Null and empty texts are dropped and duplicate rows are kept. A null ``lang`` is set to the detected language, with
    ties broken alphabetically. Raises an error if the corpus has texts but no labels.
    """
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Duplicate rows are reduced to one. Null and empty texts never match other documents, so they are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. All rows are kept, including duplicates.

    Null and empty texts are unchanged. Overlapping matches use the placeholder of the first match.
    """
    return personal_data.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights of 5, 2 and 1, using the corpus's word count as the budget.

    A document can appear up to three times. A null source is treated as a separate source. Null and empty texts count
    as zero words and are only included in full passes over their source. Duplicate rows are sampled together.
    """
    word_counts_df = mixing.with_word_count(
        docs.select("doc_id", "source", "text", struct("*").alias("row"))
    )
    mixed_df = mixing.mix_sources(
        word_counts_df, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mixing.explode_copies(mixed_df).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids (null for null text, empty for empty text). All rows are kept."""
    encoded_df = piece_lattice.encode_pieces(
        docs, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    )
    return encoded_df.withColumn("n_pieces", size("piece_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
