import numpy as np

import corpus_pipeline
from tests.llm.texts import generate_prose
from tests.support.tables import create_dataframe


def test_packed_output_reflects_every_stage(spark, tokenizer, tmp_path):
    benchmark_question = generate_prose(9, 30)
    # The token is a fake credential used only in this test.
    secret_template = generate_prose(5, 90) + ' token = "{}"'
    texts = {
        1: generate_prose(1, 3000),
        2: generate_prose(1, 3000) + " appended",
        3: "too short to keep",
        4: f"{generate_prose(4, 70)} {benchmark_question}",
        5: secret_template.format("9f2c41d7b08e5a63c1f47d920be3a85617cd40fa"),
        6: generate_prose(7, 90).upper(),
        7: generate_prose(7, 90),
        8: None,
    }
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    create_dataframe(spark, schema, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = create_dataframe(
        spark, "item_id bigint, text string", [(1, benchmark_question)]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).sort("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    expected_texts = {1: texts[1], 5: secret_template.format("[REDACTED]"), 7: texts[7]}
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }
