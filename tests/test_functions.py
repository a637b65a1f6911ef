"""Tests for column expressions on edge-case values. The malformed inputs are synthetic."""

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricelens.functions import arithmetic, casts, dates, payloads, text
from tests.builders import FIRST_LOAD_TIME, make_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(column, values, data_type="string"):
        df = make_df(spark, f"n int, x {data_type}", list(enumerate(values)))
        return [value for _, value in sorted(df.select("n", column).collect())]

    return run


@pytest.fixture(scope="module")
def assert_maps(evaluate):
    def check(column, cases, data_type="string"):
        assert dict(zip(cases, evaluate(column, cases, data_type))) == cases

    return check


def test_safe_integer(assert_maps):
    valid = {"07": 7, " -3\t": -3, "+4\n": 4, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        ["2016.0", "", "1e3", "\xa01", "\x011", "٣", str(2**63), None]
    )
    assert_maps(casts.safe_integer("x"), valid | invalid)


def test_safe_decimal(assert_maps):
    valid = {
        ".5": "0.5",
        " 5.\n": "5",
        "4e-05": "0.00004",
        "-0.0000000005": "-0.000000001",
        "1e-999999999": "0",
        "0e50": "0",
        "9" * 29: "9" * 29,
    }
    invalid = [
        "",
        "-",
        ".",
        "NaN",
        "Infinity",
        "1,204.5",
        "1d",
        "1e29",
        "1e999999999",
        "٣",
        None,
    ]
    expected = {
        value: Decimal(number) for value, number in valid.items()
    } | dict.fromkeys(invalid)
    assert_maps(casts.safe_decimal("x"), expected)


def test_safe_boolean(assert_maps):
    false_cases = dict.fromkeys(["yes", "1", " true", "true\n", None], False)
    assert_maps(casts.safe_boolean("x"), {"true": True, "TRUE": True} | false_cases)


def test_labels_trim_unicode_whitespace_but_collapse_only_ascii_whitespace(assert_maps):
    cases = {
        "\u2003Hard \t\n CHEESE\xa0": "hard cheese",
        "É\xa0\x0bÖ": "é\xa0\x0bö",
        " ": "",
    }
    assert_maps(text.normalize_label(F.col("x")), cases)
    assert_maps(text.blank_to_null(F.col("x")), {" A  b\n": "A  b", "\u3000": None})


def test_word_stems(assert_maps):
    cases = {
        "Berries, berry & EGGS": ["berry", "egg"],
        "Swiss hummus 2%": ["swiss", "hummus"],
    }
    assert_maps(text.word_stems(F.col("x")), cases)


def test_json_scalar_extracts_only_scalars_from_a_single_valid_object(spark):
    cases = {
        '{"a": "text"}': "text",
        ' {"a": 2016.0} ': "2016.0",
        '{"a": false}': "false",
        '{"a": 2.50}': "2.50",
        '{"b": "1.0, \\"", "a": -0 }': "-0",
        '{"a": 1E+400}': "1E+400",
        '{"a": 123456789.123456789}': "123456789.123456789",
        '{"a": "a\ufdd0b\\uFDD0s\\\\ufdd0"}': "a\ufdd0b\ufdd0s\\ufdd0",
        '{"a": "\ufdd0n1.5"}': "\ufdd0n1.5",
        '{"a": 1, 2.5: 1}': None,
        '{"a": 02.5}': None,
        '{"a": "[1]"}': "[1]",
        '{"a": "{\\"[x"}': '{"[x',
        '{"a": "\\u005b1]"}': "[1]",
        '{"a": [1]}': None,
        '{"a": {"a": 1}}': None,
        '{"A": 1}': None,
        '{"a": 1} x': None,
        '{"a": 1}, 2': None,
        '{"a": 1}, {"a": 2}': None,
        '{"a": 1}]}': None,
        '[{"a": 1}]': None,
        "{'a': 1}": None,
        '{"a": 1, "b": NaN}': None,
        '{"a": 1, "b"': None,
        "": None,
    }
    parsed_df = make_df(
        spark, "x string", [(payload,) for payload in cases]
    ).withColumn("parsed", payloads.parse_object("x", "a string"))
    assert (
        dict(parsed_df.select("x", payloads.json_scalar("parsed.a")).collect()) == cases
    )


def test_parse_object_matches_python_json_on_fuzzed_input(evaluate):
    rng = random.Random(5)
    valid_json = '{"a": [{"b": 1}, {"b": [2.5, "x"]}], "c": [1, {"d": "e"}],"f": {"g": null}, "h": "i"}'

    def mutate_json():
        pos = rng.randrange(len(valid_json))
        fragment = rng.choice(["", "7,", "[],", "{},", *'{}[]",:x0\\\n'])
        return (
            valid_json[:pos]
            + fragment
            + valid_json[pos + rng.choice([0, 0, 1, 2, 8]) :]
        )

    def count_elements(payload):
        try:
            parsed = json.loads(payload)
        except ValueError:
            return None
        return len(parsed["a"]) if isinstance(parsed.get("a"), list) else 0

    cases = sorted({mutate_json() for _ in range(20_000)})
    document = payloads.parse_object(
        "x", "a array<struct<b string>>, c string, h string"
    )
    actual = evaluate(
        F.when(document.isNotNull(), F.zeroifnull(F.array_size(document.a))), cases
    )
    assert [
        case for case, count in zip(cases, actual) if count != count_elements(case)
    ] == []


json_strings = st.builds(
    json.dumps, st.text('[{"\\}],:.1aé\n\ufdd0nsm'), ensure_ascii=st.booleans()
)
json_numbers = st.from_regex(
    r"\A-?(0|[1-9][0-9]{0,40})(\.[0-9]{1,30})?([eE][+-]?[0-9]{1,3})?\Z"
)
json_texts = st.recursive(
    st.sampled_from(["null", "true", "false"]) | json_numbers | json_strings,
    lambda inner: (
        st.lists(inner).map(lambda values: f"[{', '.join(values)}]")
        | st.builds("{{{}: {}}}".format, json_strings, inner)
    ),
    max_leaves=6,
)


@few_examples
@given(st.lists(json_texts, min_size=30, max_size=30))
def test_json_subtree_round_trips(spark, values):
    def parse(value):
        return json.loads(value or "null", parse_float=Decimal)

    df = make_df(
        spark, "n int, x string", [(n, f'{{"a": {v}}}') for n, v in enumerate(values)]
    )
    subtrees_df = df.withColumn(
        "parsed", payloads.parse_object("x", "a string")
    ).select("n", payloads.json_subtree("parsed.a", "x", "$.a"))
    assert [parse(value) for _, value in sorted(subtrees_df.collect())] == list(
        map(parse, values)
    )


amounts = st.integers(-(10**27), 10**27).map(lambda units: Decimal(f"{units}e-9"))


@few_examples
@given(st.lists(st.tuples(amounts, amounts), min_size=30, max_size=30))
def test_quotients_and_differences_preserve_nine_decimal_places(evaluate, pairs):
    # Catch double rounding: rounding to a higher scale first would push this quotient up to a tie.
    pairs = [*pairs, (Decimal("1e9"), Decimal("2000000000000000000.000000001"))]
    context = Context(prec=90, rounding=ROUND_HALF_UP)
    quantum = Decimal("1e-9")
    data_type = f"struct<a {casts.AMOUNT_TYPE}, b {casts.AMOUNT_TYPE}>"
    operands = F.col("x.a"), F.col("x.b")
    quotients = [
        context.quantize(context.divide(a, b), quantum) if b else None for a, b in pairs
    ]
    assert evaluate(arithmetic.ratio(*operands), pairs, data_type) == quotients
    difference = arithmetic.evaluate_exact(lambda a, b: a - b, *operands)
    assert evaluate(difference, pairs, data_type) == [
        context.subtract(a, b) for a, b in pairs
    ]


def test_large_amounts_preserve_nine_decimal_places(assert_maps):
    amount = F.col("x")
    thirds = {
        Decimal("1e20"): Decimal("3" * 20 + ".333333333"),
        Decimal(2): Decimal("0.666666667"),
    }
    thirds[Decimal("-2e28")] = Decimal("-" + "6" * 28 + ".666666667")
    assert_maps(arithmetic.ratio(amount, F.lit(3)), thirds, casts.AMOUNT_TYPE)
    tenfold = {Decimal("9e27"): Decimal("9e28"), Decimal("1e28"): None}
    assert_maps(
        arithmetic.ratio(amount, F.lit(Decimal("0.1"))), tenfold, casts.AMOUNT_TYPE
    )

    difference = arithmetic.evaluate_exact(
        lambda a, b: a - b, amount, F.lit(Decimal("1e-9"))
    )
    assert_maps(
        difference,
        {Decimal("1e23"): Decimal("9" * 23 + ".999999999")},
        casts.AMOUNT_TYPE,
    )
    with pytest.raises(PySparkException, match="out of range"):
        assert_maps(difference, {Decimal("9e28"): None}, casts.AMOUNT_TYPE)

    threshold = Decimal(9 * 10**28)
    is_above = arithmetic.is_positive(
        lambda a, b: 4 * a - 4 * b, amount, F.lit(threshold)
    )
    assert_maps(
        is_above,
        {Decimal(f"{threshold}.000000001"): True, threshold: False, 0: False},
        casts.AMOUNT_TYPE,
    )


def test_implied_unit_value(assert_maps):
    unit_value = arithmetic.implied_unit_value(F.lit(1), F.col("x"))
    cases = {
        Decimal(300): Decimal("0.3333"),
        Decimal(-2_000_000): Decimal("-0.0001"),
        0: None,
    }
    assert_maps(unit_value, cases, casts.AMOUNT_TYPE)


def test_month_helpers(assert_maps):
    assert_maps(
        dates.month_key("x", "12"), {2024: date(2024, 12, 1), None: None}, "bigint"
    )
    assert_maps(
        dates.next_month(F.col("x")), {date(2024, 12, 31): date(2025, 1, 1)}, "date"
    )
    assert_maps(dates.month_label(F.col("x")), {date(2018, 1, 1): "Jan 2018"}, "date")


@pytest.mark.parametrize(
    "parts", [(2024, 13), (2024, 0), (0, 1), (10_000, 1), (2**40, 1)]
)
def test_month_key_raises_on_invalid_year_or_month(evaluate, parts):
    with pytest.raises(PySparkException, match="impossible month"):
        evaluate(dates.month_key("x.y", "x.m"), [parts], "struct<y bigint, m bigint>")


def test_utc_date_ignores_the_session_time_zone(assert_maps, configured):
    with configured({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_maps(
            dates.utc_date(F.col("x")),
            {FIRST_LOAD_TIME: FIRST_LOAD_TIME.date()},
            "timestamp",
        )
