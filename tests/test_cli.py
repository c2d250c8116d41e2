"""End-to-end tests for the command-line interface."""

from dataclasses import replace

import pytest
from tillwatch import cli


def test_scoring_without_bundle_fails_with_error_message(spark, out, capsys):
    assert (
        cli.main(["score-uploads", "--uploads", out, "--bundle", out, "--out", out])
        == 1
    )
    assert "No complete model bundle" in capsys.readouterr().err


def test_out_of_range_threshold_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "score-uploads",
                "--uploads",
                "u",
                "--bundle",
                "b",
                "--out",
                "o",
                "--threshold",
                "1",
            ]
        )
    assert "from 0.1 to 0.9" in capsys.readouterr().err
