"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import json
import runpy
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from hashlib import md5
from random import Random

from pyspark.sql import functions as F

from aerostrata.functions import json_text, keys, numbers, text, times
from tests.support import evaluate_column_function, assert_column_results, at


def expect_nulls(*values):
    return dict.fromkeys((*values, None))


def test_trim_strips_only_ascii_whitespace():
    assert_column_results(
        text.trimmed, {" \t\r\n\f\va b\n": "a b", "\u00a0a": "\u00a0a", None: None}
    )
    assert_column_results(
        text.is_blank, {"": True, " \t": True, " a": False, None: None}
    )


def test_labels_are_uppercased_with_unicode_rules():
    cases = {" zürich\t": "ZÜRICH", "straße": "STRASSE", " ": "", None: "UNKNOWN"}
    assert_column_results(text.label_or_unknown, cases)
    assert_column_results(
        text.is_known, {"TLV": True, "": False, "UNKNOWN": False, None: False}
    )


def test_codes_keep_ascii_letters_and_digits():
    assert_column_results(
        text.alphanumeric_code, {" qv-12_3 ": "QV123", "é٣-": "", None: None}
    )


def test_flight_key_normalizes_flight_number_but_not_date_format():
    expected_key = md5(b"QV001_2025-03-04").hexdigest()
    key_from_number = partial(keys.flight_key, day_text=F.lit(" 2025-03-04\t"))
    assert_column_results(
        key_from_number, {"QV001": expected_key, " qv-001": expected_key, None: None}
    )
    key_from_date = partial(keys.flight_key, F.lit("QV001"))
    assert_column_results(
        key_from_date, {"04-03-2025": md5(b"QV001_04-03-2025").hexdigest(), None: None}
    )


def test_extracts_numbers_from_identifiers():
    max_bigint = 2**63 - 1
    embedded_cases = {"#00-17": 17, f"BK{max_bigint}": max_bigint, "0" * 30 + "5": 5}
    assert_column_results(
        keys.embedded_number,
        embedded_cases | expect_nulls("BK-", str(max_bigint + 1), "٣"),
    )
    assert_column_results(
        keys.plain_number,
        {"\v007\n": 7} | expect_nulls("+7", "BK-7", "7.0", "", "9" * 19),
    )
    trailing_cases = {"PAY-9-13858": 13858, "00007": 7, "P" + "9" * 18: 10**18 - 1}
    assert_column_results(
        keys.trailing_number,
        trailing_cases | expect_nulls("P-1234", "P-13858\n", "1" * 19),
    )
    assert_column_results(
        keys.tail_number,
        {"PAY-7713858": 13858} | expect_nulls("1234", "PAY-1234", "12345 "),
    )


def test_counts_and_prices_require_plain_notation():
    assert_column_results(
        numbers.whole_number,
        {" +4\t": 4, "-0": 0} | expect_nulls("2.0", "1e2", "2147483648"),
    )
    valid_cases = {
        "1.005": Decimal("1.01"),
        "\f-1.005\n": Decimal("-1.01"),
        "+7": Decimal(7),
    }
    valid_cases["0" * 50 + "1." + "4" * 50] = Decimal("1.44")
    invalid_cases = expect_nulls(
        "12,50", "$9", ".5", "5.", "1e2", "99999999.995", "9" * 50
    )
    assert_column_results(
        partial(numbers.decimal_number, scale=2), valid_cases | invalid_cases
    )


def test_rates_are_inverted_unless_zero():
    inverses = {
        3.5: Decimal("0.28571"),
        -64.0: Decimal("-0.01563"),
        0.0: 0,
        float("inf"): 0,
    }
    assert_column_results(
        numbers.inverted_rate, inverses | expect_nulls(1e-9, float("nan")), "double"
    )


def test_quotients_avoid_double_rounding():
    just_under_half = partial(numbers.rounded_quotient, divisor=F.lit(20_000_001))
    assert_column_results(
        just_under_half, {100_000: 0, 100_001: Decimal("0.01")}, "bigint"
    )
    exact_half = partial(numbers.rounded_quotient, divisor=F.lit(200))
    assert_column_results(
        exact_half, {1: Decimal("0.01"), -1: Decimal("-0.01"), None: None}, "bigint"
    )
    assert_column_results(
        partial(numbers.rounded_quotient, divisor=F.lit(0)), {1: None}, "bigint"
    )


def test_parses_timestamp_and_date_strings():
    valid_cases = {
        "2025-3-4": at("2025-03-04"),
        "\t2025-03-04T9:05\n": at("2025-03-04 09:05"),
        "2024-02-29 23:59:59.123456": at("2024-02-29 23:59:59.123456"),
        # This time falls in a DST gap in the session time zone.
        "2025-03-09 02:30": at("2025-03-09 02:30"),
    }
    invalid_cases = expect_nulls(
        *("", "2025", "2025-02-29", "25-03-04", "2025-03-04T", "2025-03-04  9:05"),
        *(
            "2025-03-04 9:5",
            "2025-03-04 24:00",
            "2025-03-04 23:59:60",
            "2025-03-04T09:05Z",
        ),
        "2025-03-04 09:05:00.1234567",
    )
    assert_column_results(times.timestamp_text, valid_cases | invalid_cases)
    assert_column_results(
        times.day_text,
        {" 2025-3-4": at("2025-03-04")} | expect_nulls("2025-03-04 00:00"),
    )


def test_slash_dates_are_day_first_in_schedules_and_year_first_in_bookings():
    valid_schedule_dates = dict.fromkeys(
        ("4/3/2025", " 04/03/2025 10:00", "2025-3-4 junk"), at("2025-03-04")
    )
    invalid_schedule_dates = expect_nulls(
        "2025/03/04", "31/2/2025", "2025-03-04 n/a", "2025-03-04T10:00", ""
    )
    assert_column_results(
        times.schedule_day, valid_schedule_dates | invalid_schedule_dates
    )
    valid_booking_dates = dict.fromkeys(
        (" 2025-03-04", "04-03-2025", "2025/03/04"), "2025-03-04"
    )
    invalid_booking_dates = expect_nulls("04/03/2025", "2025-3-4", "2025/03-04", "NULL")
    assert_column_results(
        times.repaired_day,
        valid_booking_dates | {"45-13-2025": "2025-13-45"} | invalid_booking_dates,
    )


def test_parses_time_of_day():
    expected_minutes = {
        "0:05": 5,
        " 23:59": 1439,
        "12:05 AM": 5,
        "12:05 PM": 725,
        "09:05 PM": 1265,
    }
    valid_cases = {
        time_str: timedelta(minutes=minutes)
        for time_str, minutes in expected_minutes.items()
    }
    invalid_cases = expect_nulls(
        "24:00", "9:5", "9:05 pm", "9:05PM", "0:05 AM", "13:00 PM", "9:05:00"
    )
    assert_column_results(
        partial(times.time_of_day, twelve_hour=True), valid_cases | invalid_cases
    )
    assert_column_results(times.time_of_day, expect_nulls("9:05 PM"))


def test_durations_truncate_toward_zero():
    start = F.lit("2025-03-09 01:59:30").cast("timestamp_ntz")
    expected_hours = {
        at("2025-03-09 02:59"): 0,
        at("2025-03-09 04:00"): 2,
        at("2025-03-09 00:00"): -1,
    }
    assert_column_results(
        lambda end: times.elapsed(start, end, times.HOUR),
        expected_hours,
        "timestamp_ntz",
    )


def test_timestamp_truncation_ignores_session_time_zone():
    timestamp = at("2025-03-09 02:30:15")
    assert_column_results(
        times.hour_start, {timestamp: at("2025-03-09 02:00")}, "timestamp_ntz"
    )
    assert_column_results(
        times.month_start, {timestamp: date(2025, 3, 1)}, "timestamp_ntz"
    )


def test_json_validation_requires_single_well_formed_value():
    valid_json = (
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        "[]",
        "null",
        '"text"',
        "-1.5e3",
        "true",
    )
    invalid_json = (
        *(
            "",
            " ",
            "{",
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "1,2",
            "{'a': 1}",
            '{"a": 1,}',
            "{a: 1}",
        ),
        *('{"a": NaN}', '{"a": 01}', '{"a": "\t"}', '{"a": "\\x"}', "\ufeff{}", None),
    )
    assert_column_results(
        json_text.is_json,
        dict.fromkeys(valid_json, True) | dict.fromkeys(invalid_json, False),
    )
    object_cases = {"{}": {}, '{"a": "\\u00e9\\n", "b": null}': {"a": "é\n", "b": None}}
    assert_column_results(
        json_text.json_members,
        object_cases | expect_nulls(*valid_json[2:], *invalid_json),
    )


def test_json_scalar_distinguishes_scalars_from_nested_values():
    def extract_scalar(document):
        return json_text.json_scalar(document, json_text.json_members(document), "a")

    scalar_cases = {
        '{"a": " x"}': " x",
        '{"a": "[x]"}': "[x]",
        '{"a": 5}': "5",
        '{"a": true}': "true",
    }
    assert_column_results(
        extract_scalar,
        scalar_cases
        | expect_nulls('{"a": [1]}', '{"a": {}}', '{"A": 1}', '{"b": {"a": 1}}'),
    )


def test_json_amounts_are_rounded_from_exact_literals():
    def extract_amount(document):
        return json_text.json_amount(
            document, json_text.json_members(document)["a"], "a"
        )

    amounts = {
        "1.005": "1.01",
        '" -1.005"': "-1.01",
        "1.5e2": "150",
        "12345678.90": "12345678.9",
    }
    amounts["0.00499999999999999999999"] = "0"
    cases = {
        f'{{"a": {literal}}}': Decimal(rounded) for literal, rounded in amounts.items()
    }
    assert_column_results(
        extract_amount,
        cases | expect_nulls('{"a": "1.5e2"}', '{"a": 1e30}', '{"a": true}', "{}"),
    )


def test_plain_layout_extraction_matches_json_parser_on_fuzzed_input():
    base_document = '{"a": "x-1.y", "b":-10.50}'
    rng = Random(1)
    fuzzed_documents = {base_document}
    for _ in range(3000):
        start = rng.randrange(len(base_document) + 1)
        noise = "".join(rng.choices('{}[]":, \\\n-.0ae', k=rng.randrange(3)))
        fuzzed_documents.add(
            base_document[:start] + noise + base_document[start + rng.randrange(3) :]
        )

    def extract_values(document):
        values = F.array(
            json_text.plain_value(document, 0), json_text.plain_value(document, 1)
        )
        return F.when(json_text.has_plain_layout(document, ["a", "b"]), values)

    extracted = {
        document: values
        for document, values in evaluate_column_function(
            extract_values, fuzzed_documents
        ).items()
        if values
    }
    assert base_document in extracted and len(extracted) < len(fuzzed_documents)
    for document, values in extracted.items():
        assert json.loads(document, parse_float=str, parse_int=str) == dict(
            zip("ab", values)
        )


def test_member_lookup_is_ascii_case_insensitive():
    def extract_status(document):
        return json_text.get_member_ignore_case(
            json_text.json_members(document), "status"
        )

    assert_column_results(
        extract_status,
        {'{"STATUS": "a"}': "a"} | expect_nulls('{"ſtatus": "a"}', '{"status ": "a"}'),
    )


def test_member_type_detection_ignores_string_contents():
    document = r'{"a":"5","b\"":5,"c":"[\\","d":[],"e":{"x":1},"f":null,"":false,"a":1}'
    [member_types] = evaluate_column_function(
        json_text.json_member_types, [document]
    ).values()
    expected_types = [
        "string",
        "number",
        "string",
        "array",
        "object",
        "null",
        "boolean",
    ]
    assert member_types == list(
        zip(["a", 'b"', "c", "d", "e", "f", ""], expected_types)
    )


def test_large_json_documents_are_fully_parsed():
    document = '{"note": "' + r"x\"é" * 50_000 + '", "a": 7}'
    cases = {document: "7", document + "x": None}
    assert_column_results(lambda json_col: json_text.json_members(json_col)["a"], cases)
    [member_types] = evaluate_column_function(
        json_text.json_member_types, [document]
    ).values()
    assert dict(member_types) == {"note": "string", "a": "number"}


def test_numeric_literals_are_preserved_at_any_position():
    def extract_scalar(document):
        return json_text.json_scalar(document, json_text.json_members(document), "a")

    literals = ("1.50", "12345678.5", "-0", "1E+2", "1e999")
    templates = ('{"a": %s}', '{"b": [-2.0, true, "3 \\" 4"], "a":%s , "c": null}')
    cases = {
        template % literal: literal for template in templates for literal in literals
    }
    assert_column_results(extract_scalar, cases | {'{"a": "7 up"}': "7 up"})


def test_end_marker_is_unique_per_process():
    marker = runpy.run_path(json_text.__file__)["_END_MARKER"]
    forged_documents = [
        f'{{"amount":5}},{{"{marker}":""}}] junk',
        f'5,"{marker}"] junk',
    ]
    assert_column_results(json_text.json_members, expect_nulls(*forged_documents))
    assert_column_results(json_text.is_json, dict.fromkeys(forged_documents, False))


def test_json_exceeding_parser_limits_is_treated_as_malformed():
    def make_document(depth: int, num_digits: int) -> str:
        return '{"a": 1, "b": ' + "[" * depth + "9" * num_digits + "]" * depth + "}"

    cases = {
        make_document(900, 900): True,
        make_document(1001, 1): False,
        make_document(1, 1100): False,
    }
    assert_column_results(json_text.is_json, cases)
