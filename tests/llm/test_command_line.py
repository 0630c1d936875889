"""Tests for the corpus query CLI."""

import pytest

from gaugeworks.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import assert_rows


def test_job_writes_output(spark, tmp_path):
    documents(spark, {1: "Released under the MIT License.", 2: None}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["licenses", str(tmp_path), f"{tmp_path}/found"], spark)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/found").select("doc_id", "labels"),
        [(1, "mit"), (2, "")],
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "80%" in capsys.readouterr().out
