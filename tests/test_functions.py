"""Tests for key parsing, text normalization, recoding and subtype classification."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException

from oncoweave.functions.keys import classify_key_error, parse_date, participant_number
from oncoweave.functions.names import (
    find_name_collisions,
    identifier,
    suffix_shared_names,
)
from oncoweave.functions.status import STANDARD_VOCABULARY, recode
from oncoweave.functions.subtypes import Receptors
from oncoweave.functions.text import (
    ascii_upper,
    closest_term,
    safe_folder_name,
    parse_lookup_code,
)
from oncoweave.specs import Lookup


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", expression).collect())

    return evaluate_expression


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parses_participant_numbers(evaluate, either_mode):
    valid = {"104": 104, "0104": 104, "  7 ": 7, "0": 0, "9" * 18: 10**18 - 1}
    invalid = dict.fromkeys(
        [None, "", "9" * 19, "1 04", "104\n", "+1", "-1", "1.0", "P-1", "１"]
    )
    assert evaluate(participant_number("text"), valid | invalid) == valid | invalid


def test_parses_dates(evaluate, either_mode):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        " 2019/03/01 00:00:00 ": datetime(2019, 3, 1),
        "2020-03-08T02:30:00": datetime(2020, 3, 8, 2, 30),
        "1900/01/01": datetime(1900, 1, 1),
        "2199-12-31 23:59:59": datetime(2199, 12, 31, 23, 59, 59),
    }
    nonexistent = [
        "1900-02-29",
        "2020-13-01",
        "2020-01-01 24:00:00",
        "2020-01-01 00:00:60",
    ]
    malformed = [
        "2020-1-1",
        "2020-01/01",
        "2020-01-01 10:00",
        "2020-01-01T00:00:00Z",
        "2020",
    ]
    expected = valid | dict.fromkeys([None, "", "1899-12-31", *nonexistent, *malformed])
    assert evaluate(parse_date("text"), expected) == expected


def test_extra_date_formats_ignore_daylight_saving_gaps(evaluate):
    expected = {
        "08.03.2020 02:30": datetime(2020, 3, 8, 2, 30),
        "14.03.2021": datetime(2021, 3, 14),
        "2020-01-02": datetime(2020, 1, 2),
        "soon": None,
    }
    formats = ["dd.MM.yyyy", "dd.MM.yyyy HH:mm"]
    assert evaluate(parse_date("text", formats), expected) == expected


@pytest.mark.parametrize(
    ("parse", "text"),
    [(participant_number, None), (participant_number, "x"), (parse_date, "x")],
)
def test_strict_parsing_raises_on_invalid_input(evaluate, parse, text):
    with pytest.raises(PySparkException, match="Not a valid"):
        evaluate(parse("text", strict=True), [text])


def test_strict_date_parsing_allows_blanks(evaluate):
    expected = {None: None, " ": None, "2020-01-01": datetime(2020, 1, 1)}
    assert evaluate(parse_date("text", strict=True), expected) == expected


def test_classifies_key_errors(evaluate):
    expected = {
        " 01": None,
        None: "missing",
        "  ": "missing",
        "\t": "malformed",
        "x": "malformed",
    }
    assert (
        evaluate(classify_key_error("text", participant_number("text")), expected)
        == expected
    )


def test_standard_recoding_requires_exact_match(evaluate):
    recoded = {
        "High Expression": "Positive",
        "Equivocal": "Negative",
        "Low Expression": "Negative",
    }
    expected = recoded | {
        text: text for text in (None, "", "positive", "N/A", "Equivocal?")
    }
    assert evaluate(STANDARD_VOCABULARY.recode("text"), expected) == expected


def test_recoding_rules_apply_in_order(evaluate):
    assert evaluate(recode("text", {"b": ["a"], "c": ["b"], "d": []}), "ax") == {
        "a": "c",
        "x": "x",
    }


def test_text_functions(evaluate):
    assert evaluate(ascii_upper("text"), ["aßä1z"]) == {"aßä1z": "Aßä1Z"}
    codes = {"7": 7, "-7": -7, "07": None, " 7": None, "7.0": None, "x": None}
    assert evaluate(parse_lookup_code("text"), codes) == codes
    suggestions = {" CAT ": "cat", "bat": "cat", "h😀t": "hat", "dog": None}
    assert evaluate(closest_term("text", ["cat", "hat"], 1), suggestions) == suggestions


def test_folder_names_are_sanitized_and_unique(evaluate):
    names = evaluate(
        safe_folder_name("text"), ["arm_1", "arm 1", "arm/1", "", "..", "é" * 999]
    )
    assert names["arm_1"] == "arm_1"
    assert len(set(names.values())) == len(names)
    assert all(
        name.isascii() and "/" not in name and len(name) < 110
        for name in names.values()
    )


def test_subtype_rules_for_all_status_combinations(spark):
    expected = {
        ("positive", "Negative"): ("Luminal A", "HR Positive", False),
        ("positive", "Positive"): ("Luminal B", "HER2", False),
        ("positive", "other"): ("Undetermined", "HR Positive", False),
        ("negative", "Negative"): ("Triple Negative", "Triple Negative", False),
        ("negative", "Positive"): ("Undetermined", "HER2", True),
        ("negative", "other"): ("Undetermined", None, True),
        ("open", "Negative"): ("Undetermined", None, True),
        ("open", "Positive"): ("Undetermined", "HER2", True),
        ("open", "other"): ("Undetermined", None, True),
    }
    statuses = list(product(["Positive", "Negative", "positive", None], repeat=3))
    receptors = Receptors()
    df = spark.createDataFrame(statuses, "er string, pr string, her2 string").select(
        "*",
        receptors.subtype(),
        receptors.receptor_group(),
        receptors.lacks_information(),
    )
    for er, pr, her2, *actual in df.collect():
        hr_status = "negative" if er == pr == "Negative" else "open"
        hr_status = "positive" if "Positive" in (er, pr) else hr_status
        her2 = her2 if her2 in ("Positive", "Negative") else "other"
        assert tuple(actual) == expected[hr_status, her2]


def test_column_name_helpers():
    assert identifier("PD-L1") == "pdl1"
    assert identifier("TP53 Result Type") == "tp53_result_type"
    assert find_name_collisions(["ER", "PR", "er"]) == ["ER", "er"]
    assert suffix_shared_names(["a", "b"], ["b", "c"]) == (["a", "b_x"], ["b_y", "c"])


def test_lookup_keys():
    assert Lookup("marker", "lists", "marker/id").key_column == "id"
    assert Lookup("marker").applies
    assert not Lookup("participant", "study", "ParticipantID").applies
