"""Tests for each corpus pipeline stage, using a synthetic corpus with one case per outcome."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spotgrid.llm.frames import staged
from spotgrid.sinks.files import read_table
from spotgrid.workspace import create_small_df
from tests.building import collect_dicts, rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    keeps_clashing_columns,
    prose,
    with_conflicting_columns,
)

LETTERS = "aeklmn"
ITEM = prose(1, 20, LETTERS)
PASSAGE = prose(2, 60, LETTERS)


def text(seed: int, word_count: int = 200) -> str:
    return prose(seed, word_count, LETTERS)


def document(number: int | None, body: str | None, lang="xx", source="web") -> tuple:
    return number, body, lang, source, body and len(body) or None


CLEAN_DOCS = [
    document(1, text(11)),
    document(2, f"{text(12)}\n{PASSAGE}", source=None),
    document(3, text(13, 4), lang=None),
    document(4, text(14, 100_000), source="books"),
    document(None, text(15)),
]
DROPPED_DOCS_BY_STAGE = {
    "language_id": [
        document(5, None),
        document(6, ""),
        document(7, prose(16, 50, "бвгд"), None),
    ],
    "simhash_dedup": [
        CLEAN_DOCS[0],
        document(8, text(11).upper()),
        document(9, CLEAN_DOCS[3][1] + " me"),
    ],
    "substring_dedup": [document(10, PASSAGE)],
    "decontamination": [document(11, f"{text(17)} {ITEM} {text(18)}")],
}
UNCUT = document(12, f"{PASSAGE}\n{text(19)}")
CUT = document(12, text(19))


def write_inputs(spark, data_dir, docs: list[tuple]) -> str:
    create_small_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_small_df(spark, "item_id long, text string", [(1, ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    expected = [
        *CLEAN_DOCS,
        UNCUT,
        *(row for dropped in DROPPED_DOCS_BY_STAGE.values() for row in dropped),
    ]
    data_dir = write_inputs(spark, tmp_path, [])
    docs_df = with_conflicting_columns(
        create_small_df(spark, DOCUMENTS_SCHEMA, expected)
    )
    docs_df = docs_df.withColumn("removed", docs_df.lang)
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = staged(stage(spark, docs_df, data_dir))
        for row in DROPPED_DOCS_BY_STAGE[name]:
            expected.remove(row)
        if name == "substring_dedup":
            expected[expected.index(UNCUT)] = CUT
        actual = collect_dicts(docs_df)
        assert sorted((tuple(row.values())[:5] for row in actual), key=str) == sorted(
            expected, key=str
        )
        assert docs_df.columns == columns and all(map(keeps_clashing_columns, actual))

    mixed = collect_dicts(corpus_pipeline.mix_and_shuffle(spark, docs_df, data_dir))
    assert {tuple(row.values())[:5] for row in mixed} <= set(expected)
    sizes = [
        sum(row[4] for row in expected if row[3] == source)
        for source in (None, "web", "books")
    ]
    rate = sum(sizes) / sum(size**0.5 for size in sizes) / sizes[0] ** 0.5
    assert sum(row["source"] is None for row in mixed) == pytest.approx(
        rate, abs=3 * rate**0.5
    )


@pytest.mark.parametrize("count", [0, 40])
def test_cli_writes_corpus(spark, tmp_path, count):
    docs = [document(doc_id, text(100 + doc_id % 20, 30)) for doc_id in range(count)]
    data_dir = write_inputs(spark, tmp_path, docs)
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/corpus"])
    corpus_df = read_table(spark, f"{data_dir}/corpus")
    assert corpus_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
        "shuffle_key",
    ]
    doc_ids = {row["doc_id"] for row in collect_dicts(corpus_df)}
    assert doc_ids <= set(range(20)) and len(doc_ids) >= count / 5


def test_short_benchmark_item_is_reported_but_drops_no_rows_by_default(
    spark, tmp_path, caplog
):
    benchmark_df = create_small_df(
        spark, "item_id long, text string", [(1, ITEM), (2, "in")]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = create_small_df(
        spark, DOCUMENTS_SCHEMA, map(document, (1, 2, 3), (ITEM, "in it", "clean"))
    )
    stage = corpus_pipeline.drop_benchmark_leaks
    report_path = f"{tmp_path}/report"
    assert rows(stage(spark, docs_df, str(tmp_path), report_path), "doc_id") == [
        (2,),
        (3,),
    ]
    assert rows(read_table(spark, report_path)) == [(1, 20, False, 1), (2, 1, True, 1)]
    assert (
        "2 benchmark items leak (1 short ones)" in caplog.text
        and report_path in caplog.text
    )
    assert rows(
        stage(spark, docs_df, str(tmp_path), drop_for_short_items=True), "doc_id"
    ) == [(3,)]


def test_only_final_corpus_copy_remains_in_shared_storage(spark, tmp_path, storage):
    assert collect_dicts(
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, CLEAN_DOCS[:3] + [UNCUT])
        )
    )
    files = set(storage.rglob("*.parquet"))
    assert (
        len({file.parent for file in files if "text" in pq.read_schema(file).names})
        == 1
    )
