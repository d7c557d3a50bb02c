"""Test that the CLI runs corpus jobs by name and passes options as job parameters."""

import pytest

from stocksieve.llm import sharding
from stocksieve.llm.__main__ import COMMANDS, main


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {command.__name__ for command in COMMANDS} < set(
        capsys.readouterr().out.split()
    )


def test_passes_options_to_job_and_saves_output(
    spark, odd_dir, odd_docs, out_dir, tmp_path
):
    save_path = str(tmp_path / "listing")
    main(
        [
            "document_shards",
            odd_dir,
            "--out-dir",
            out_dir,
            "--n-shards",
            "3",
            "--save",
            save_path,
        ]
    )
    assert sharding.read_slot_map(spark, out_dir).n_shards == 3
    assert spark.read.parquet(save_path).count() == odd_docs.count()
