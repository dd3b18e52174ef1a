"""Generate a small sales dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed CSV and JSON. Values are sampled from
small pools so that ties, duplicates and boundary values are common. Each table is skewed, with one
hot key holding about a third of its rows.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from ordermill.domain import STAGE_HOURS
from ordermill.schemas import REPORT_MAP_FIELDS
from tests.support import at

NUMBERS = [
    f"{number:08d}" for number in (*range(58, 70), *range(120, 200, 2), 191, 0)
] + [
    *("", " 00000060", "60", "T-00000061", "00000062\n", "٠٠٠٠٠٠٦٣"),
    *("99999999", "100000000", "9" * 18, "9" * 19),
]
PRODUCTS = 4 * ["Model 2000", "Model 4000"] + [
    *(None, "", "null", "all", "MODEL 4000", "model 2000", "Model_4000", "Model 4000 "),
    *("Model 4000\n", "MODÈL 2000"),
]
DISPATCH = 3 * ["Dispatched", "Order Received"] + [
    "Order Confirmed",
    "dispatched",
    None,
]
DELIVERY = 2 * ["Delivered", "Unsuccessful", None] + ["In Transit", "", "null"]
POSTCODES = [
    *("QD12 4WY", "QD12 4WY", None, " qd1 2ab ", "", "null", "QA1 1AA", "QA1 1AA\n"),
    *("1AB", "ßQ12 3AB", "Q1 AB", "ABC123 4DE", "V9 9ZZ"),
]

# Includes both daylight saving time transitions in Europe/London.
STORED_DAYS = [
    *(
        "1999-12-31",
        "2000-01-01",
        "2021-12-28",
        "2022-01-01",
        "2022-01-15",
        "2022-03-27",
    ),
    *(
        "2022-10-30",
        "2023-03-31",
        "2023-04-01",
        "2023-12-31",
        "2024-01-01",
        "2024-05-31",
    ),
    *("2024-06-23", "2024-06-26", "2024-06-27", "2024-06-30"),
]
FEED_DAYS = [
    "2024-07-01",
    "2024-07-04",
    "2024-07-31",
    "2024-08-01",
    "2024-08-28",
    "2024-08-31",
]
TIMES = [
    "00:00:00",
    "00:30:00",
    "01:00:01",
    "01:30:00",
    "04:59:59.999999",
    "05:00:00",
    "23:30:00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    orders = [_order(rng, STORED_DAYS) for _ in range(240)]
    orders += [
        _order(rng, STORED_DAYS) | {"order_number": f"{n:08d}"} for n in range(300, 340)
    ]
    return {
        "sales_orders": orders + 40 * orders[:1] + rng.choices(orders, k=20),
        "order_feed": _generate_feed(rng),
        "fulfilment_timings": _generate_timings(rng),
        "postcodes": [
            {"id": id_, "postcode": text} for id_, text in enumerate(POSTCODES, 1)
        ],
        "postcode_lines": _generate_postcode_lines(rng),
        "report_requests": _generate_requests(),
        "report_snapshots": _generate_snapshots(rng),
        "order_plan": _generate_plan(rng),
    }


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_timestamp(rng: Random, days: list[str]) -> datetime:
    return at(f"{rng.choice(days)} {rng.choice(TIMES)}")


def _order(rng: Random, days: list[str]) -> dict:
    order_date = _random_timestamp(rng, days)
    postcode_ids = [*range(1, len(POSTCODES)), None, 0, -5, 2**40]

    def random_status_date() -> datetime | None:
        hours = rng.choice([None, None, -30, 0, 0.5001, 5, 24, 24 * 14, 24 * 400])
        return None if hours is None else order_date + timedelta(hours=hours)

    return {
        "order_number": _skewed_choice(rng, NUMBERS),
        "product_type": rng.choice(PRODUCTS),
        "order_date": order_date,
        "customer_age": rng.choice([None, -1, 8, 9, 10, 25, 74, 75, 100]),
        "order_quantity": rng.choice([None, -2, 0, 1, 2, 9, 10, 2**31 - 1]),
        "delivery_postcode": _skewed_choice(rng, postcode_ids),
        "billing_postcode": _skewed_choice(rng, postcode_ids),
        "dispatch_status": rng.choice(DISPATCH),
        "dispatch_date": random_status_date(),
        "delivery_status": rng.choice(DELIVERY),
        "delivery_date": random_status_date(),
    }


def _generate_feed(rng: Random) -> list[dict]:
    days = 4 * FEED_DAYS + [
        "2014-07-01",
        "2022-03-27",
        "2024-06-30",
        "2024-09-01",
        "2034-07-01",
    ]
    order_numbers = NUMBERS[::2] + [
        None,
        None,
        *(f"{number:08d}" for number in range(330, 380)),
    ]
    messages = []
    for feed_id in rng.sample(range(10**12), 240):
        order = _order(rng, days) | {"order_number": _skewed_choice(rng, order_numbers)}
        if rng.random() < 0.05:
            order["order_date"] = None
        if messages and rng.random() < 0.15:
            order = rng.choice(messages)
        messages.append(
            order
            | {"feed_id": feed_id, "arrived_at": _random_timestamp(rng, FEED_DAYS)}
        )
    messages += 30 * messages[:1] + rng.choices(messages, k=30)
    rng.shuffle(messages)
    return messages


def _generate_timings(rng: Random) -> list[dict]:
    # 1/32 of an hour is exactly 112.5 seconds.
    hours = [-1 / 32, 0.0, 1 / 32, 1.0, 4.0, 26.5, -30.0]
    thresholds = [0.0, 0.29, 0.3, 0.4, 0.6, 0.8, 0.99, 0.999]
    order_numbers = NUMBERS + [f"{number:08d}" for number in range(300, 380)]
    return [
        {stage: rng.choice(hours) for stage in STAGE_HOURS}
        | {"order_number": number, "u": rng.choice(thresholds)}
        for number in order_numbers
        if rng.random() < 0.8
    ]


def _generate_postcode_lines(rng: Random) -> list[dict]:
    lines = 12 * ["QD12 4WY,live,street,1,2,Somewhere"] + [
        *(
            "",
            " ",
            "QA1 1AA",
            "live",
            ",live",
            '"",live',
            "  ,live",
            "QB1 1AA,live",
            "null,live",
        ),
        *(
            "QC1 1AA,Live",
            "QC2 2AA, live",
            "QC3 3AA,live ",
            "QC4 4AA,",
            "QC5 5AA,terminated,live",
        ),
        *(
            '"QE1 1AA","live"',
            '"QE2, rear",live,x',
            '"QE3 ""A""",live',
            "QE4\\,live",
            "#QE5,live",
        ),
        *(
            " qd1 2ab ,live",
            "postcode,live",
            "Ａ,live",
            "\U0001f4ee,live",
            "QF1 1AA,live",
        ),
        "QG1 1AA,live," + "x" * 5_000,
        "QG2 2AA,live" + ",x" * 30_000,
    ]
    rng.shuffle(lines)
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines, 1)]


def _generate_requests() -> list[dict]:
    type_args = [
        *(
            None,
            "",
            "all",
            "ALL",
            "null",
            "model_2000",
            "Model 4000",
            "modèl_2000",
            "model_4000_",
        ),
        *("model%", "x' OR '1'='1", "day", "month", "year", "Day", "month "),
    ]
    requests = [
        {"route": route, "type_arg": type_arg, "group_arg": group_arg}
        for route in ("total", "sort", "Sort")
        for type_arg in type_args
        for group_arg in (None, "true", "false", "True", "")
    ]
    common_fields = {"requested_at": at("2024-07-01")}
    return [
        request | common_fields | {"request_id": id_}
        for id_, request in enumerate(requests)
    ]


def _generate_snapshots(rng: Random) -> list[dict]:
    def make_body(**overrides) -> str:
        n_orders = rng.randrange(5)
        report = {name: {"a": 1, 'é"\\': n_orders - 1} for name in REPORT_MAP_FIELDS}
        report["top_postcodes"] = dict.fromkeys(
            rng.sample(["A", "a", "B", "null", ""], 3), 1
        )
        report |= {
            "full_total": n_orders,
            "total_sold_units": 3 * n_orders,
            "bill_match_deliv": 0,
        }
        return json.dumps(report | overrides, indent=rng.choice([None, 2]))

    invalid_scalars = [None, "7", 7.0, 1.5, True, [7], {"a": 7}, 10**20, ""]
    invalid_maps = [
        None,
        7,
        "x",
        "",
        [],
        {"a": None},
        {"a": "1"},
        {"a": 1.5},
        {"a": {"b": 1}},
    ]
    bodies = [
        *(make_body() for _ in range(20)),
        *(make_body(full_total=value) for value in invalid_scalars),
        *(make_body(total_sold_units=value) for value in invalid_scalars),
        *(make_body(top_postcodes=value) for value in invalid_maps),
        *(make_body(type_total=value) for value in invalid_maps),
        *(
            make_body(ages={}),
            make_body(ages={"1": 2**63 - 1, "2": 9}),
            make_body(remark={"full_total": [1]}),
        ),
        make_body(full_total=0, **{name: {} for name in REPORT_MAP_FIELDS}),
        *(
            None,
            "",
            "{}",
            "null",
            "7",
            "timed out",
            make_body()[:-1],
            make_body()[:90],
            f"[{make_body()}]",
        ),
        *(
            f"\n {make_body()}\r\n",
            make_body() + " x",
            make_body() + "{}",
            make_body() + "]",
            make_body() + ",1",
        ),
        "{'full_total': 1}",
    ]
    ids = rng.sample(range(1000), 2 * len(bodies))
    keys = [f"own/{index}" for index in range(len(bodies))]
    keys += [rng.choice(["busy", "busy", "Busy"]) for _ in bodies]
    return [
        {
            "snapshot_id": id_,
            "object_key": key,
            "saved_at": _random_timestamp(rng, FEED_DAYS),
            "body": body,
        }
        for id_, key, body in zip(ids, keys, 2 * bodies)
    ]


def _generate_plan(rng: Random) -> list[dict]:
    days = [None, date(2024, 7, 1), date(2024, 8, 28), date(2024, 8, 31)]
    counts = [None, -1, 0, 1, 3, 4, 5, len(POSTCODES), len(POSTCODES) + 1]
    batches = [(day, count) for day in days for count in counts] + [(days[1], 4097)]
    ids = rng.sample(range(-50, 50), len(batches))
    return [
        {"plan_id": id_, "order_day": day, "order_count": count}
        for id_, (day, count) in zip(ids, batches)
    ]
