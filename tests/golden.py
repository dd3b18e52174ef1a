"""Golden dataset of nine orders and six postcodes, with hand-calculated expected results.

Orders 1 and 2 fall on either side of the early dispatch cutoff, and orders 4 and 5 on either side
of the order age limit as of 5 February 2022. Order 6 is in transit but not pending, order 8 loses
the tie-break for fifth place in the top postcodes, and order 9 has an unknown postcode.
"""

from ordermill.schemas import ORDER_COLUMNS
from tests.support import at

_ORDERS_TEXT = """
1 | 2000 | 1999-12-31 21:53:59 | 74 | 9 |  1 |  1 | Dispatched      | 2000-01-01 04:59:59
2 | 4000 | 2022-01-01 21:54:00 |  9 | 1 |  1 |  2 | Dispatched      | 2022-01-02 05:00:00
3 | 2000 | 2022-01-31 00:00:00 | 11 | 2 |  2 |  2 | Dispatched      | 2022-01-31 07:06:00
4 | 4000 | 2022-02-01 23:59:59 | 25 | 3 |  2 |  2 | Order Received  | 2022-02-02 00:11:59
5 | 2000 | 2022-02-02 00:00:00 | 25 | 4 |  3 |  3 | Order Confirmed | 2022-02-02 01:06:00
6 | 2000 | 2022-02-04 12:00:00 | 40 | 5 |  4 |  1 | Dispatched      | 2022-02-04 19:06:00
7 | 4000 | 2022-02-04 18:00:00 | 10 | 6 |  5 |  5 | Order Received  | 2022-02-04 18:12:00
8 | 2000 | 2022-02-04 09:00:00 | 40 | 7 |  6 |  6 | Dispatched      | 2022-02-04 16:06:00
9 | 2000 | 2022-02-04 10:00:00 | 11 | 8 | 99 | 99 | Dispatched      | 2022-02-04 17:06:00
"""

_DELIVERIES = {
    1: ("Unsuccessful", at("2000-01-02 07:59:59")),
    2: ("Delivered", at("2022-01-03 08:00:00")),
    3: ("Delivered", at("2022-02-01 10:06:00")),
    6: ("In Transit", at("2022-02-04 20:06:00")),
    8: ("Delivered", at("2022-02-05 19:06:00")),
    9: ("Delivered", at("2022-02-05 20:06:00")),
}


def _order(line: str) -> dict:
    number, model, order_date, *int_fields, status, dispatch_date = map(
        str.strip, line.split("|")
    )
    values = [
        number.zfill(8),
        f"Model {model}",
        at(order_date),
        *map(int, int_fields),
        status,
    ]
    values += [at(dispatch_date), *_DELIVERIES.get(int(number), (None, None))]
    return dict(zip(ORDER_COLUMNS, values))


ORDERS = [_order(line) for line in _ORDERS_TEXT.strip().splitlines()]

POSTCODES = list(
    enumerate(["AA1 1AA", "BB2 2BB", "CC3 3CC", "DD4 4DD", "EE5 5EE", "FF6 6FF"], 1)
)

RAW_POSTCODES = """\
BB2 2BB,live,x,1
ZZ9 9ZZ,terminated,x,2
AA1 1AA,live,x,3
YY8 8YY,Live,x,4
XX7 7XX,,x,5
CC3 3CC,live,x,6
DD4 4DD,live,x,7
FF6 6FF,live,x,8
EE5 5EE,live,x,9
"""

EXPECTED_REPORT = {
    "full_total": 9,
    "total_sold_units": 45,
    "type_total": {"Model 2000": 6, "Model 4000": 3},
    "delivery_status": {"Delivered": 4, "In Transit": 1, "Unsuccessful": 1, "null": 3},
    "dispatch_status": {"Dispatched": 6, "Order Confirmed": 1, "Order Received": 2},
    "orders_by_day": {"01": 2, "02": 1, "04": 4, "31": 2},
    "orders_by_month": {"01": 2, "02": 6, "12": 1},
    "orders_by_year": {"22": 8, "99": 1},
    "top_postcodes": {
        "AA1 1AA": 2,
        "BB2 2BB": 2,
        "CC3 3CC": 1,
        "DD4 4DD": 1,
        "EE5 5EE": 1,
    },
    "bill_match_deliv": 7,
    "ages": {"9": 1, "10": 1, "11": 2, "25": 2, "40": 2, "74": 1},
}
