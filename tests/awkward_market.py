"""Generate a small synthetic market dataset with a high rate of edge cases.

Values are drawn from low-cardinality pools, so ties and duplicates are common. Timestamps cluster
around hour, day, month and year boundaries and around a daylight-saving gap. The data is skewed
towards one account and one ticker, and some JSON and CSV payloads are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

from tests.builders import at

NAN, INFINITY = float("nan"), float("inf")

TICKERS = ["HOT"] * 6 + [
    "AAA",
    "BBB",
    "CCC",
    "ÅÄÖ",
    "\U0001f4c8",
    "Ａ",
    "hot",
    " HOT",
    "",
    None,
]
BASKET_TICKERS = [f"T{number:03}" for number in range(300)]
USERS = ["whale"] * 5 + ["ann", "bob", "cy", "dee", "Ann", "", None]
ACTIONS = ["buy"] * 6 + ["sell"] * 6 + ["BUY", "transfer", None]
SHARES = [10] * 6 + [20] * 4 + [30, 990, 0, -10, 2_000_000_000, None]
PRICES = [1.0, 1.01, 1.05, 2.0, 2.1, 4.0, 0.5, 33.33, 99.99, 1.005] * 2
INVALID_PRICES = [0.0, -1.01, NAN, INFINITY, -INFINITY, None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-10-01 24:00:00",
    "2024-10-01T10:00:00",
    "2024-10-01 10:00:00.5",
    "2024-10-01 10:00:00\n",
    " 2024-10-01 10:00:00",
    "2024-10-1 10:00:00",
    "2024-10-01",
]
COMPANY_NAMES = [
    None,
    "",
    " Pad  Ltd ",
    'The "Best", Inc.',
    "Two\nlines",
    "Back\\slash",
    "Société",
    "#1",
]
BOUNDARY_TIMESTAMPS = [
    at("2023-12-31 23:59:59"),
    at("2024-03-10 02:30:00"),
    at("2024-09-30 23:45:00"),
    at("2024-10-01 09:00:00"),
    at("2024-10-04 17:00:00"),
    at("2024-11-01 00:00:00"),
    at("2024-11-03 01:30:00"),
    at("2024-12-31 16:59:59"),
    at("2025-01-01 00:00:00"),
    at("2025-01-06 10:00:00"),
]
OFFSETS = [
    0,
    0,
    0,
    1,
    2,
    30,
    59,
    60,
    300,
    301,
    1800,
    1801,
    3599,
    3600,
    3601,
    7200,
    7201,
]
DELAYS = [
    0,
    0.5,
    1,
    1,
    59,
    3600,
    7199.999999,
    7200,
    86_400,
    40 * 86_400,
    -5,
    -3 * 86_400,
]
INVALID_NUMBERS = ["1e3", "12,5", " 7", True, None, [1]]
JSON_NUMBERS = [10, 20.9, -0.5, "30", "-4.75", 2**31 - 1, 2**31, *INVALID_NUMBERS]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "ping",
    '{"a": 1} x',
    "[{}] []",
    "{'a': 1}",
    "[{}",
]


class EdgeCaseMarketGenerator:
    """Seeded test data generator. Call `tables` to get the rows of every raw table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        orders = self._orders()
        registered_tickers = sorted({*TICKERS[:12], *BASKET_TICKERS[5:]})
        return {
            "order_docs": orders,
            "order_feed": self._feed(),
            "order_files": self._order_files(),
            "broker_lines": self._broker_lines(orders),
            "stock_prices": self._prices(),
            "market_index": self._index(),
            "company_info": list(zip(registered_tickers, cycle(COMPANY_NAMES))),
            "market_files": self._market_files(),
            "listing_changes": self._notices(),
            "market_holidays": [(date(2024, 10, 2), "Fair"), (date(2024, 10, 2), None)],
        }

    def _moment(self) -> datetime:
        if self.random.random() < 0.25:
            return at("2024-09-20") + timedelta(
                seconds=self.random.randrange(110 * 86_400)
            )
        return self.pick(BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=self.pick(OFFSETS) * self.pick([1, -1])
        )

    def _feed_time(self) -> datetime | None:
        jittered_time = self._moment() + timedelta(
            microseconds=self.pick([0, 0, 0, 1, -1, 500_000])
        )
        return None if self.random.random() < 0.02 else jittered_time

    def _line(self) -> tuple | None:
        line = tuple(
            map(self.pick, (TICKERS, ACTIONS, SHARES, PRICES + INVALID_PRICES))
        )
        return None if self.random.random() < 0.02 else line

    def _lines(self) -> list[tuple | None]:
        return [self._line() for _ in range(self.pick([0, 1, 2, 3]))]

    def _order_contents(self) -> list[tuple]:
        contents = [
            (self._moment(), self.pick(USERS), self._lines()) for _ in range(1500)
        ]
        contents += [(self._moment(), self.pick(USERS), None) for _ in range(10)]
        for size in (33, 40, 40, 45, 60, 280, 290):
            tickers = self.random.sample(BASKET_TICKERS[: size + 10], size)
            basket = (
                self._moment(),
                "fund",
                [(ticker, "buy", 10, 2.0) for ticker in tickers],
            )
            contents += [basket] * (2 if size == 45 else 1)
        for member in range(40):
            burst_order = (
                BOUNDARY_TIMESTAMPS[3],
                f"ring{member:02}",
                [("AAA", self.pick(["buy", "sell"]), 70, 7.0)],
            )
            contents.append(burst_order)
            for _ in range(self.pick([1, 2, 2, 2])):
                event_time = self._moment()
                for user, side in ((member, "buy"), (member + 1, "sell")):
                    contents.append(
                        (
                            event_time,
                            f"ring{user:02}",
                            [("BBB", side, 100 + member, 7.0)],
                        )
                    )
        return contents

    def _orders(self) -> list[tuple]:
        orders = []
        for index, (event_time, user, lines) in enumerate(self._order_contents()):
            raw_timestamp = (
                self.pick(INVALID_TIMESTAMPS)
                if self.random.random() < 0.04
                else str(event_time)
            )
            order_id = self.pick([f"id{index}"] * 12 + [f"id{index // 2}", "hot", None])
            orders += [(event_time, raw_timestamp, order_id, user, lines)] * self.pick(
                [1] * 12 + [2, 3]
            )
        self.random.shuffle(orders)
        return [
            (doc_id - 5, event_time + timedelta(seconds=self.pick(DELAYS)), *rest)
            for doc_id, (event_time, *rest) in enumerate(orders)
        ]

    def _broker_lines(self, orders: list[tuple]) -> list[tuple]:
        rows = []
        for _, received_at, _, order_id, user, lines in self.random.sample(orders, 200):
            broker_order_id = self.pick([order_id] * 9 + ["never stored"])
            for line_no, line in enumerate(lines or [self._line()], 1):
                values = self.pick([line] * 9 + [self._line()]) or (None,) * 4
                line_metadata = self.pick([line_no] * 5 + [1, None]), self.pick(
                    [received_at] * 5 + [None]
                )
                rows += [(broker_order_id, *line_metadata, user, *values)] * self.pick(
                    [0, 1, 1, 1, 1, 1, 2]
                )
        return rows

    def _prices(self) -> list[tuple]:
        rows = [
            (
                self._feed_time(),
                self.pick(TICKERS[:-4]),
                self.pick(PRICES + INVALID_PRICES),
            )
            for _ in range(1500)
        ]
        for day in range(70):
            close_time = at("2024-10-01 16:00:00") + timedelta(days=day)
            close_prices = {"T010": 5.0, "T011": self.pick([1.1, 2.2]), None: 1.0}
            rows += [
                (close_time, ticker, price) for ticker, price in close_prices.items()
            ]
        return rows + [(BOUNDARY_TIMESTAMPS[0], "T012", 3.0)]

    def _index(self) -> list[tuple]:
        values = [
            Decimal(text)
            for text in ("10.00", "10.01", "50.50", "20.20", "0.00", "-3.01")
        ]
        rows = [(self._feed_time(), self.pick([*values, None])) for _ in range(400)]
        close_times = (
            at("2024-10-01 16:00:00") + timedelta(days=day) for day in range(70)
        )
        return rows + [
            (close_time, self.pick(values[:4])) for close_time in close_times
        ]

    def _notices(self) -> list[tuple]:
        change_types = [
            "list",
            "list",
            "rename",
            "rename",
            "delist",
            "move",
            "Move",
            None,
        ]
        pools = TICKERS, change_types, COMPANY_NAMES, TICKERS
        rows = [(self._feed_time(), *map(self.pick, pools)) for _ in range(80)]
        chain = [(f"T{number:03}", f"T{number + 1:03}") for number in range(20, 57)]
        cycles = [
            ("T100", "T101"),
            ("T101", "T102"),
            ("T102", "T101"),
            ("T103", "T103"),
        ]
        rows += [
            (self._moment(), old, "move", None, new) for old, new in chain + cycles
        ]
        self.random.shuffle(rows)
        changes = [(change_id, *row) for change_id, row in enumerate(rows)]
        return changes + self.random.sample(changes, 10)

    def _json_order(self) -> dict:
        def generate_line() -> object:
            fields = {
                "ticker": self.pick(TICKERS),
                "action": self.pick(ACTIONS),
                "shares": self.pick(JSON_NUMBERS),
                "price": self.pick(JSON_NUMBERS),
                "Price": 5,
            }
            return self.pick([self._some_of(fields)] * 8 + [None, 3, "{}", []])

        lines = [generate_line() for _ in range(self.pick([0, 1, 2, 3]))]
        fields = {
            "timestamp": self.pick([str(self._moment())] * 20 + INVALID_TIMESTAMPS),
            "transaction_id": "made-up",
            "user_id": self.pick(USERS),
            "transactions": self.pick(
                [lines] * 9 + [None, json.dumps(lines), {"ticker": "HOT"}]
            ),
            "memo": '"],[{',
        }
        return self._some_of(fields)

    def _some_of(self, fields: dict) -> dict:
        shuffled = self.random.sample(list(fields.items()), len(fields))
        return {key: value for key, value in shuffled if self.random.random() < 0.93}

    def _json_text(self, value: object) -> str:
        text = json.dumps(
            value, indent=self.pick([None, 2]), ensure_ascii=self.pick([True, False])
        )
        return self.pick(
            [text] * 6 + [f" {text}\n", text[:-1], text * 2, self.pick(MALFORMED_JSON)]
        )

    def _feed(self) -> list[tuple]:
        payloads = [self._json_text(self._json_order()) for _ in range(250)] + [
            None,
            "[{}]",
            "{}",
        ]
        rows = [
            (index, self._moment(), payload) for index, payload in enumerate(payloads)
        ]
        return rows + self.random.sample(rows, 30)

    def _order_files(self) -> list[tuple]:
        order_batches = [
            [self._json_order() for _ in range(self.pick([0, 1, 8]))] for _ in range(50)
        ]
        contents = [
            *map(self._json_text, order_batches),
            "{}",
            "[{}, null]",
            "[{}, 1]",
            '["{}"]',
            "[[]]",
        ]
        return [
            (file_id, f"orders_{file_id}.json", text)
            for file_id, text in enumerate(contents)
        ]

    def _market_files(self) -> list[tuple]:
        timestamps = ["2024-03-10 02:30:00", '"2024-10-01 09:00:00"'] * 3
        timestamps += ["", "2024-10-01", "timestamp"]
        numbers = ["1.5", "-20", '"7.125"', "123456789012.5"] * 2 + [
            "",
            '""',
            "1e3",
            "NaN",
            " 1",
        ]
        strings = [
            "HOT",
            " hot ",
            '"a, ""b"" c"',
            '" padded "',
            "Åäö",
            "",
            '""',
            "#1",
            "a\\b",
        ]
        column_pools = {
            "company_info": [strings, strings],
            "market_index": [timestamps, numbers],
            "stock_prices": [timestamps, strings, numbers],
            "weather": [timestamps, numbers],
        }
        rows = []
        for file_id in range(40):
            dataset = self.pick(list(column_pools))
            lines = ["some,header"]
            for _ in range(self.pick([0, 5, 25])):
                fields = [self.pick(pool) for pool in column_pools[dataset]]
                variants = [fields] * 8 + [
                    fields[:-1],
                    [*fields, "x"],
                    [*fields, ""],
                    [],
                    ["  "],
                ]
                lines.append(",".join(self.pick(variants)))
            content = self.pick(["\n", "\r\n"]).join(lines + self.pick([[], [""]]))
            rows.append((file_id, f"{dataset}_{file_id}.csv", dataset, content))
        return rows
