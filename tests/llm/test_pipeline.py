"""The corpus pipeline on odd documents, an empty table and missing labels.

All texts here are made up for the test.
"""

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import odd_texts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_pipeline_without_usable_labels_keeps_one_of_each_text(spark, tmp_path, kind):
    texts = odd_texts() if kind == "odd" else []
    rows = [(k, t, None, "web" if k % 3 else None, None) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.warns(UserWarning, match="no labelled texts"):
        out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    kept = {r.doc_id for r in out.collect()}
    # 6 and 7 repeat 5; 8 and 9 are near copies of it; 1 and 2 are blank like 0 or nearly so.
    assert kept == ({0, 2, 3, 4, 5, *range(10, len(texts))} if texts else set())
