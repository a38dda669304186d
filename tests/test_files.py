"""Tests for changing the extension of output files."""

from spotgrid.sinks.files import rename_text_files


def test_renames_text_files_in_all_partitions(spark, tmp_path):
    lines_df = spark.range(0, 100, 1, 2).selectExpr(
        "string(id)", "concat('a ', id % 3) AS part"
    )
    output_dir = tmp_path / "lines"
    lines_df.write.option("maxRecordsPerFile", 1).partitionBy("part").text(
        str(output_dir)
    )
    rename_text_files(spark, str(output_dir), "json")
    assert sorted(int(file.read_text()) for file in output_dir.rglob("*.json")) == list(
        range(100)
    )
    assert not list(output_dir.rglob("*.txt")) and (output_dir / "_SUCCESS").exists()
