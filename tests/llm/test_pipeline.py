"""End-to-end pipeline tests on a small corpus with injected test cases. The insult is a made-up word."""

import random
from collections import Counter

import corpus_pipeline
from supplylake.frames import create_local_dataframe
from supplylake.llm.jobs import resolve_tokenizer_path
from supplylake.llm.pieces import decode_pieces
from supplylake.scratch import materialize
from tests.llm import prose

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_chars BIGINT"


def write_corpus(spark, data_dir, rows, labels) -> str:
    documents_df = create_local_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    colliding_columns = (
        f"'mine' AS {name}"
        for name in ("original", "predicted", "n_removed", "kept", "place", "passes")
    )
    documents_df.selectExpr("*", *colliding_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(15)
    texts = {
        doc_id: prose.text(rng, 120) + " snarfwit" * (doc_id % 5 == 0)
        for doc_id in range(100)
    }
    texts |= {
        101: texts[1],
        102: f"{texts[2]}\nkalo mi",
        103: texts[3] + " suvo",
        104: None,
        106: "",
        None: "dipu",
    }
    texts[107] = prose.text(rng, 20_000)
    rows = [
        (doc_id, text, [None, "a", "b"][(doc_id or 0) % 3])
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[4]],
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(70)],
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    input_rows, non_toxic, substring_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs[:-1]
    )

    def get_dropped_ids(before, after) -> set:
        return set(
            Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)
        )

    assert get_dropped_ids(input_rows, non_toxic) == set(range(0, 100, 5))
    assert get_dropped_ids(non_toxic, substring_deduped) == {101}
    assert [
        (row.text, row.n_chars) for row in substring_deduped if row.doc_id == 102
    ] == [("kalo mi", 7)]
    assert get_dropped_ids(substring_deduped, near_deduped) == {4, 103}
    assert set(mixed) <= set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert all(value == "mine" for row in mixed for value in row[4:])
    decoded_rows = (
        decode_pieces(stage_dfs[-1], resolve_tokenizer_path())
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(map(tuple, decoded_rows)) == Counter(row[:2] for row in mixed)


def test_document_with_null_id_is_dropped_only_if_duplicate(spark, documents, tmp_path):
    rng = random.Random(16)
    text_with_id, unique_text, duplicate_text = (prose.text(rng, 120) for _ in range(3))
    rows = [
        (7, text_with_id),
        (None, f"{text_with_id} suvo"),
        (None, unique_text),
        (None, duplicate_text),
        (None, duplicate_text),
    ]
    deduped_rows = corpus_pipeline.drop_near_duplicates(
        spark, documents(rows), str(tmp_path)
    ).collect()
    assert Counter(map(tuple, deduped_rows)) == Counter(
        [(7, text_with_id), (None, unique_text), (None, duplicate_text)]
    )


def test_documents_with_null_or_shared_ids_are_upsampled_independently(spark, tmp_path):
    rows = [
        (doc_id, f"kalo {page}", "a", 6) for doc_id in (None, 7) for page in range(10)
    ]
    mixed_df = corpus_pipeline.mix_to_weights(
        spark,
        create_local_dataframe(spark, rows + rows[9:11], DOCUMENTS_SCHEMA),
        str(tmp_path),
    )
    repeat_counts = Counter(map(tuple, mixed_df.collect()))
    assert set(repeat_counts) == set(rows) and Counter(repeat_counts.values()) == {
        1: 10,
        2: 10,
    }


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
