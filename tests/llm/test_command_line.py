"""Tests for the corpus query CLI."""

from __future__ import annotations

import pytest

from searoom.llm.__main__ import main
from tests.llm.corpora import read_sample_rows


def test_shuffled_shards_requires_output_and_writes_rows_and_shards(
    spark, sample_dir, tmp_path, capsys
):
    args = ["shuffled_shards", "--tables", sample_dir, "--save-as", f"{tmp_path}/rows"]
    with pytest.raises(SystemExit):
        main(args)
    assert "needs --output" in capsys.readouterr().err
    main([*args, "--output", f"{tmp_path}/shards"])
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("rows", "shards")
    ]
    assert counts[0] == counts[1] > 0


def test_writes_conversations_as_training_text(spark, sample_dir, tmp_path):
    main(
        [
            "rendered_conversations",
            "--tables",
            sample_dir,
            "--save-as",
            f"{tmp_path}/chats",
        ]
    )
    texts = [row.text for row in spark.read.parquet(f"{tmp_path}/chats").collect()]
    n_turns = len(read_sample_rows(sample_dir, "conversations", "turn"))
    assert sum(text.count("</s>") for text in texts) == n_turns
