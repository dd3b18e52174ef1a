import re

import pytest

from ordermill.operators.questions import FIELDS, Question, answer
from ordermill.queries.metrics import custom_query
from ordermill.sources.shop import InputTables
from tests.support import to_multiset, order, write_input_tables


@pytest.mark.parametrize(
    ("question", "expected"),
    [
        (Question(), [(9,)]),
        (Question(["units", "max:customer_age"], product="model_4000"), [(10, 25)]),
        (Question(group_by=["pending"]), [(False, 6), (True, 3)]),
        (Question(where=["order_day:between:2022-01-31,2022-02-02"]), [(3,)]),
        (Question(where=["customer_age:in:9,74", "same_postcode:eq:false"]), [(1,)]),
        (Question(group_by=["area"], where=["postcode:missing"]), [("unknown", 1)]),
        (
            Question(["units"], group_by=["postcode"], top=2),
            [("AA1 1AA", 10), (None, 8)],
        ),
        (Question(["distinct:area"], where=["lead_hours:gt:34"]), [(4,)]),
        (Question(where=["delivery_date:present"]), [(6,)]),
        (
            Question(
                where=["order_date:lt:2000-01-01", "dispatch_date:gt:1999-01-01 12:00"]
            ),
            [(1,)],
        ),
        (Question(where=["product_type:eq:x' OR '1'='1, y:z"]), [(0,)]),
    ],
)
def test_query_spec_returns_expected_rows(orders, postcodes, question, expected):
    assert to_multiset(answer(orders, postcodes, question)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("test", "expected"),
    [
        *(("eq:2022-01", 2), ("ne:2022-01", 7), ("lt:2022-01", 1), ("le:2022-01", 3)),
        *(("gt:2022-01", 6), ("ge:2022-01", 8), ("between:1999-12,2022-01", 3)),
        *(("in:1999-12,2022-02", 7), ("le:9999-12", 9), ("missing", 0)),
    ],
)
def test_order_month_filters(orders, test, expected):
    assert (
        answer(orders, None, Question(where=[f"order_month:{test}"])).first()[0]
        == expected
    )


@pytest.mark.parametrize("condition", ["order_month:eq:2023-01", "order_year:eq:2023"])
def test_period_filters_are_pushed_down_as_range_predicates(
    spark, small_shop, capsys, condition
):
    answer(
        InputTables(spark, small_shop).orders, None, Question(where=[condition])
    ).explain("formatted")
    pushed_filters = re.search("PushedFilters: .*", capsys.readouterr().out)[0]
    assert (
        "GreaterThanOrEqual(order_date,2023-01-01" in pushed_filters
        and "LessThanOrEqual" in pushed_filters
    )


def test_non_numeric_results_are_returned_as_strings(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, sales_orders=[order(1, "2024-01-10"), order(2, "2024-01-11")]
    )
    spec = Question(["total", "max:order_day", "min:product_type"])
    result_df = custom_query(spark, data_dir, {"extremes": spec}).drop(
        "question", "group_values"
    )
    expected_string_rows = [
        ("max_order_day", None, "2024-01-11"),
        ("min_product_type", None, "Model 2000"),
    ]
    assert to_multiset(result_df) == to_multiset(
        [("total", 2.0, None), *expected_string_rows]
    )


def test_group_by_supports_all_fields(orders, postcodes):
    assert answer(orders, postcodes, Question(group_by=list(FIELDS))).count() == 9


def test_postcode_dimension_is_not_joined_unless_needed(orders):
    assert answer(orders, None, Question(group_by=["order_year"])).count() == 2


@pytest.mark.parametrize(
    "question",
    [
        Question([]),
        Question(["median:customer_age"]),
        Question(["sum:product_type"]),
        Question(group_by=["1; DROP TABLE orders"]),
        Question(where=["customer_age:like:1"]),
        Question(where=["customer_age:eq:old"]),
        Question(where=["customer_age:between:1"]),
        Question(where=["customer_age:in"]),
        Question(where=["customer_age:missing:1"]),
        Question(top=0),
    ],
)
def test_invalid_query_spec_is_rejected_before_execution(orders, postcodes, question):
    with pytest.raises(ValueError):
        answer(orders, postcodes, question)
