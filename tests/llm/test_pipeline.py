import random

import pytest
import sentencepiece
from pyspark.sql.functions import lit

import corpus_pipeline
from profilemill.llm.corpus import resolve_tokenizer_path
from profilemill.llm.queries import PIECE_MODEL
from profilemill.session import materialize
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "lang_pred",
    "component_id",
    "redacted",
    "size",
    "copies",
    "target",
    "key",
    "row",
    "rare",
]


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [random_text(rng, 120) for _ in range(40)]
    # The email address is synthetic.
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} abc",
        f"{random_text(rng, 50)} ada@example.org",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, "en" if i % 7 else None, [None, "a", "b", "c"][i % 4], None)
        for i, text in enumerate(texts)
    ]
    docs = documents(spark, rows + rows[:2], SCHEMA).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes or stage is corpus_pipeline.encode_pieces
        results.append(docs.collect())
        assert all(
            row[name] == "mine" for row in results[-1] for name in CONFLICTING_COLUMNS
        )
    language_filtered, deduped, redacted, mixed, encoded = results

    assert {row.doc_id for row in language_filtered} >= set(range(43))
    assert all(
        any(map(str.isalpha, row.text)) and row.lang == "en"
        for row in language_filtered
    )
    assert sorted(row.doc_id for row in deduped if row.doc_id < 43) == [*range(40), 42]
    assert {row.doc_id: row.text for row in redacted} == {
        row.doc_id: row.text.replace("ada@example.org", "<EMAIL>") for row in deduped
    }
    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    assert sorted(
        (row.doc_id, tokenizer.decode(row.piece_ids)) for row in encoded
    ) == sorted((row.doc_id, row.text) for row in mixed)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_corpus_without_valid_documents_returns_no_rows(spark, tmp_path, rows):
    documents(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_corpus_without_language_labels_raises(spark):
    with pytest.raises(ValueError, match="knows no language"):
        corpus_pipeline.keep_known_languages(
            spark, documents(spark, [(1, "word", None, "a", 4)], SCHEMA), ""
        )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [3, 4, 4]),
        ("near_duplicates", [0, 2, 3, 4]),
        ("personal_data", [0, 2, 3, 4, 4]),
        ("source_mix", [0, 2, 3, 4, 4]),
        ("sentence_pieces", [0, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input_in_isolation(
    spark, tmp_path, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = {None: None, 2: "", 3: LONG_TEXT, 4: "a bad cafe"}
    rows = [(doc_id, text, text and "en", None, None) for doc_id, text in texts.items()]
    actual = stage(
        spark, documents(spark, rows + rows[-1:], SCHEMA), str(tmp_path)
    ).collect()
    assert sorted(row.doc_id or 0 for row in actual) == kept_ids
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    for row in actual:
        text = texts[row.doc_id]
        assert (
            row.text == text
            if "text" in row
            else row.piece_ids == (None if text is None else tokenizer.encode(text))
        )
    assert stage(spark, documents(spark, [], SCHEMA), str(tmp_path)).collect() == []
