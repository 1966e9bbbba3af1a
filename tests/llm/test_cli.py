"""Tests that the corpus CLI commands write their operators' output."""

import pytest

from flowsentry.llm import cli


@pytest.mark.parametrize(
    "line, table, column",
    [
        (
            "filter-urls {data}/pages.parquet {urls} {out} --rules block:net/",
            "",
            "verdict",
        ),
        ("archive-pages {data}/pages.parquet {out}", "manifest", "pages"),
        ("filter-quality {documents} {out}", "", "text"),
        ("filter-toxic {documents} {data}/labels.parquet {out}", "", "text"),
        ("drop-near-duplicates {documents} {out}", "", "text"),
        ("cut-repeats {documents} {out}", "", "text"),
        ("decontaminate {documents} {data}/benchmark.parquet {out}", "", "text"),
        ("format-chats {data}/conversations.parquet {out}", "", "loss_mask"),
        ("pack {documents} {tokenizer} {out}", "", "ids"),
        ("write-tokens {documents} {tokenizer} {out}", "manifest", "tokens"),
    ],
)
def test_commands_write_their_output(
    spark, monkeypatch, tiny_dir, tokenizer_path, tmp_path, line, table, column
):
    monkeypatch.setattr(cli.cli, "build_session", lambda *_: spark)
    paths = {
        "out": tmp_path / "out",
        "urls": tmp_path / "urls",
        "tokenizer": tokenizer_path,
    }
    if "{urls}" in line:
        # The URL is synthetic test data.
        labelled_df = spark.sql("SELECT 'http://a.test/' AS url, true AS blocked")
        labelled_df.write.parquet(str(paths["urls"]))
    line = line.format(
        data=tiny_dir, documents=f"{tiny_dir}/documents.parquet", **paths
    )
    assert cli.main(line.split()) == 0
    assert spark.read.parquet(str(paths["out"] / table)).select(column).count() > 0
