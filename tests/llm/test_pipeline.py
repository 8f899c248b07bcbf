"""Stage-level and end-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq

import corpus_pipeline
from featuretable.runtime import materialize_table
from tests.llm.support import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, rows, data_dir):
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMA, [(*row, None, None, None) for row in rows]).coalesce(2)
    )
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize_table(stage(spark, docs_df, str(data_dir)))
        yield name, docs_df


def test_each_stage_drops_exactly_the_expected_rows(spark, data_root):
    data_dir = data_root / "sf0.01"
    benchmark_text = pq.read_table(data_dir / "benchmark.parquet")["text"][0].as_py()
    clean_rows = [
        *((i, generate_text(i, 200)) for i in range(60)),
        (60, generate_text(60, 50_000)),
        (None, generate_text("-", 200)),
    ]
    # Synthetic low-quality, toxic, duplicate and contaminated documents.
    bad_rows_by_stage = {
        "quality_rules": [
            (100, None),
            (101, ""),
            (102, generate_text("junk", 200).replace(" ", "### ")),
        ],
        "toxicity": [(103, generate_text("rude", 100) + " stupid worthless idiot")],
        "near_duplicates": [
            clean_rows[0],
            (104, clean_rows[1][1]),
            (105, replace_random_words(clean_rows[2][1], 2, 0)),
        ],
        "decontamination": [(106, f"{generate_text('leak', 200)} {benchmark_text}")],
    }
    rows = [
        *clean_rows,
        *(row for bad_rows in bad_rows_by_stage.values() for row in bad_rows),
    ]
    for name, result_df in run_stages(spark, list(rows), data_dir):
        for row in bad_rows_by_stage.get(name, []):
            rows.remove(row)
        docs_df = result_df.filter("piece = 0") if name == "packing" else result_df
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            str(doc_id) for doc_id, _ in rows
        )


def test_all_stages_handle_empty_input(spark, data_root):
    assert all(
        result_df.isEmpty()
        for _, result_df in run_stages(spark, [], data_root / "sf0.001")
    )


def test_pipeline_packs_most_sample_documents(spark, data_root):
    n_documents = pq.read_metadata(data_root / "sf0.001" / "documents.parquet").num_rows
    packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert n_documents / 2 < packed_df.filter("piece = 0").count() < n_documents
    assert packed_df.filter(
        "offset + length > 2048 OR length(ids) != 4 * length"
    ).isEmpty()


def test_cli_publishes_each_stage_once_across_reruns(
    spark, data_root, tmp_path, capsys
):
    reports = []
    for _ in range(2):
        corpus_pipeline.main(
            ["--data-dir", str(data_root / "sf0.001"), "--out-dir", str(tmp_path)]
        )
        reports.append(capsys.readouterr().out)
    assert reports[0] == reports[1]
    assert {
        (tmp_path / name / "CURRENT").read_text() for name, _ in corpus_pipeline.STAGES
    } == {"00000001"}
    clean_table, packed_table = (
        pq.read_table(tmp_path / name / "00000001" / "rows")
        for name in ("decontamination", "packing")
    )
    assert set(packed_table["doc_id"].to_pylist()) == set(
        clean_table["doc_id"].to_pylist()
    )
    assert reports[0].endswith(
        f"packing: {len(clean_table)} rows in, {len(packed_table)} out\n"
    )
