"""Test the command-line interface."""

import inspect

import pytest

from oncoweave.cli import build_parser, main
from oncoweave.jobs import find_jobs
from tests.comparison import read_part_files
from tests.studies import copy_number


def test_every_job_has_help_text_and_no_required_options(capsys):
    parser = build_parser()
    assert "participant_summary" in parser.format_help()
    for name, job in find_jobs().items():
        inspect.signature(job).bind("spark", "data")
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types(tmp_path):
    parse = build_parser().parse_args
    (tmp_path / "panel.json").write_text('{"variants": {"members": ["KRAS"]}}')
    options = parse(["single_participant_report", "data", "--participant", "7"])
    assert options.participant == 7 and not hasattr(options, "settings")
    options = parse(
        ["participant_summary", "data", "--settings", str(tmp_path / "panel.json")]
    )
    assert options.settings.variants.members == ["KRAS"]
    assert parse(["link_samples", "data", "--no-match-missing"]).match_missing is False
    assert (
        parse(
            ["stream_daily_intake", "data", "--pace", '{"max_files": 3}']
        ).pace.max_files
        == 3
    )


def test_job_applies_filters_and_saves_output(spark, study, out):
    calls = [
        copy_number("1", gene, "Gain", copy_number=5.0) for gene in ("MYC", "KRAS")
    ]
    study.add(
        "copy_number_calls", *calls, copy_number("2", "MYC", "Loss", copy_number=1.0)
    )
    filters = ["--filters", "copy_number gte 4", "gene_id/display_name in MYC,EGFR"]
    main(
        [
            "scan_filtered_table",
            study.path,
            *filters,
            "--save",
            str(out),
            "--save-as",
            "tsv",
        ]
    )
    assert [row[4:] for row in read_part_files(out)[1]] == [["MYC", "Gain", "5.0"]]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--table", "absent"], "Unknown table"),
        (["--filters", "status like x"], "Unknown operator"),
    ],
)
def test_invalid_options_exit_with_error_message(
    spark, study, capsys, options, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main(["scan_table", study.path, *options])
    assert complaint in capsys.readouterr().err
