"""Tests for extracting licence passages from synthetic documents."""

from pyspark.sql.functions import lit

from profilemill.llm.licence_scan import licence_passages
from profilemill.llm.licence_texts import TEMPLATES
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents

MIT = TEMPLATES["mit"].replace("THE AUTHORS", "ZOË 中文").rstrip(".")
ISC = TEMPLATES["isc"].replace("\n", "\n * ").rstrip(".")


def test_extracts_passages_verbatim_with_code_point_offsets(spark):
    dual_licence_text = f"naïve \U0001f600 /* {MIT}. */ İstanbul\n{ISC}"
    padded_text = f"{LONG_TEXT} {ISC}. {MIT[:120]}"
    rows = [
        (1, dual_licence_text),
        (None, padded_text),
        (3, MIT),
        (3, MIT),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = documents(spark, rows).withColumns(
        {"passages": lit(1), "label": lit(2), "licence_spans": lit(3)}
    )
    actual = licence_passages(docs).drop("coverage").collect()
    expected = [
        (
            doc_id,
            label,
            text.index(passage),
            text.index(passage) + len(passage),
            passage,
        )
        for doc_id, text in rows
        for label, passage in (("mit", MIT), ("isc", ISC))
        if passage in (text or "")
    ]
    assert len(expected) == 5 and sorted(map(tuple, actual), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert licence_passages(documents(spark, [])).collect() == []
