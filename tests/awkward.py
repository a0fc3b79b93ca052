"""Generate random feeds full of edge cases: ties, nulls, duplicates, boundary values and hot keys.

All names, addresses, numbers and corrupted lines here are synthetic test data.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import at, write_feeds

# Run times and cutoffs used by the queries, and times skipped or repeated by DST transitions.
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2015-03-08 02:30",
        "2015-03-12 12:00",
        "2015-11-01 01:30",
        "2015-12-19 12:00",
        "2016-01-01 00:00",
        "2016-01-01 12:00",
        "2016-03-01 00:00",
        "2016-03-13 02:00",
        "2016-06-01 12:00",
        "2016-06-15 12:00",
        "2016-06-30 12:00",
        "2016-07-01 12:00",
    )
]
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
TIME_OFFSETS = [
    0 * DAY,
    0 * DAY,
    -TICK,
    TICK,
    DAY,
    -DAY,
    DAY + TICK,
    -DAY - TICK,
    DAY / 2,
]
TEXTS = [
    None,
    "",
    "  ",
    "shop",
    " Shop ",
    "SHOP",
    "\tshop",
    "shop\xa0",
    "é",
    "é",
    "unknown",
]
DATE_CODES = [
    20160229,
    20160601,
    20160625,
    20160628,
    20160701,
    20150312,
    99991231,
    99991231,
]
BAD_DATE_CODES = [None, 0, -20160101, 20150229, 20151332, 18991231, 99991232, 2**31 - 1]
TIME_CODES = [0, 500, 120000, 120000, 235959]
BAD_TIME_CODES = [None, -1, 60, 6000, 240000, -(2**31)]
UUID = "0123abcd-4567-89ef-0123-456789abcdef"
UUIDS = [UUID, f" {UUID.upper()} ", UUID.replace("-", "")]
BAD_UUIDS = [
    None,
    "",
    f"{{{UUID}}}",
    f"{UUID}\n",
    UUID.replace("-", "", 1),
    "０" + UUID[1:],
]
TILL_FIELDS = [
    (["1", " 007 ", "9" * 18], ["", "9" * 19, "+1", "١"]),
    (["20160229", "19000101"], ["20150229", "18991231", "2016011", "020160101"]),
    (["0", "500", "235959", "000001"], ["240000", "60", "", "1234567"]),
    (["", " ", "42"], ["-1", '"4"']),
    (["3"], ["", "3.0"]),
    (["2", "-999999999", "-0"], ["1234567890", "1,0", "--1"]),
    (
        ["5", "5,5", "99999999.99", "5.25\r", "5 \r"],
        ["5.", ".5", "5.255", "5\n", "5\r\r", "5;"],
    ),
]


class EdgeCaseFeedGenerator(random.Random):
    """Random row generator with one method per feed, each taking a sequential row ID."""

    def mostly(self, common_values: list, rare_values: list):
        return self.choice(rare_values if self.random() < 0.1 else common_values)

    def key(self, count: int) -> int:
        """Return a skewed key: about a third of all rows get the hot key 0."""
        return 0 if self.random() < 1 / 3 else self.randrange(-2, count)

    def optional_key(self, count: int) -> int | None:
        return self.mostly([self.key(count)], [None])

    def moment(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS) + self.choice(TIME_OFFSETS)

    def price(self) -> str | None:
        return self.mostly(
            ["1.00", "2.50", "9.99"], [None, "0", "-4.20", "99999999.99"]
        )

    def values(self) -> dict:
        return {
            "quantity": self.mostly([1, 2], [None, 0, -3, 2**31 - 1, -(2**31)]),
            "unit_price": self.price(),
            "discount_rate": self.mostly([None, "0", "0.15"], ["1", "-9.99", "9.99"]),
        }

    def change(self, row_id: int) -> dict:
        return {
            "record_id": row_id,
            "changed_at": self.moment(),
            "received_at": self.moment(),
            "removed": self.random() < 0.2,
        }

    def client_records(self, row_id: int) -> dict:
        return self.change(row_id) | {
            "client_id": self.optional_key(120),
            "client_name": self.choice(TEXTS),
            "segment": self.choice(TEXTS),
            "nation_id": self.optional_key(22),
            "acct_balance": self.price(),
            "email": self.choice(
                [None, " ", f" A{self.randrange(25)}@x.example", *["none"] * 2]
            ),
            "phone": self.choice(
                ["n/a", f"+{self.randrange(50)}", f"({self.randrange(50)})"]
            ),
            "postal_code": self.choice([None, "", "a1", " A1", "B2"]),
            "merged_into": self.mostly([self.randrange(125)], [None]),
        }

    def product_records(self, row_id: int) -> dict:
        return self.change(row_id) | {
            "product_id": self.optional_key(30),
            "product_name": self.choice(TEXTS),
            "brand": self.choice([None, "b"]),
            "product_type": self.choice(TEXTS),
            "pack_size": self.choice([None, 1]),
            "retail_price": self.price(),
        }

    def territories(self, row_id: int) -> dict:
        return {
            "territory_id": row_id,
            "territory_name": self.choice(TEXTS[1:]),
            "parent_id": self.mostly(
                [row_id + 1, row_id + 1, row_id // 2], [None, 99, row_id]
            ),
        }

    def order_headers(self, row_id: int) -> dict:
        boundary = BOUNDARY_TIMESTAMPS[row_id % len(BOUNDARY_TIMESTAMPS)]
        week_offset = self.choice([0, 0, 1, 2, 3, 4]) * 7 * DAY
        return {
            "order_id": row_id,
            "client_id": self.optional_key(130),
            "ordered_at": boundary + self.choice(TIME_OFFSETS),
            "received_at": self.mostly([boundary], [self.moment()]) - week_offset,
            "store_code": self.choice(["S1", "S1", "s1", " S1", ""]),
            "channel": self.choice(["web", "web", "WEB", "web ", "", "phone"]),
            "payment_code": self.choice([None, 1, 2]),
            "amount_paid": self.choice([self.price(), "1.01", "1.02"]),
            "order_uid": self.choice(UUIDS + BAD_UUIDS),
            "remark": self.choice([None, " ", "😀" * 3]),
        }

    def order_lines(self, row_id: int) -> dict:
        order_id = self.key(320)
        boundary = BOUNDARY_TIMESTAMPS[order_id % len(BOUNDARY_TIMESTAMPS)]
        return self.values() | {
            "line_id": row_id,
            "order_id": order_id,
            "line_number": self.choice([1, 1, -1]),
            "product_id": self.optional_key(34),
            "ship_date": self.mostly(DATE_CODES, BAD_DATE_CODES),
            "entered_at": boundary + self.choice(TIME_OFFSETS),
            "received_at": self.mostly(
                [boundary + self.choice(TIME_OFFSETS)], [self.moment()]
            ),
            "returned": self.choice([None, True, False]),
        }

    def line_corrections(self, row_id: int) -> dict:
        return self.values() | {
            "correction_id": row_id,
            "line_id": self.key(120) * 8,
            "issued_at": self.choice(BOUNDARY_TIMESTAMPS[:3]),
            "received_at": self.moment(),
            "voided": self.random() < 0.4,
        }

    def till_exports(self, row_id: int) -> dict:
        file_index, line_no = divmod(row_id, 4)
        data_line = ";".join(self.mostly(*field) for field in TILL_FIELDS)
        trailer = self.choice(
            ["#END;2", "#END;02\r", "#END;2", "#END;2\n", "#END;1", "#END;2 "]
        )
        return {
            "export_line_id": row_id,
            "file_name": ["a", "A", "a ", f"f{file_index}"][file_index % 4],
            "received_at": at("2016-01-01 12:00") + (file_index - 10) * DAY,
            "line_no": self.mostly([line_no], [3]),
            "raw_text": self.mostly(
                [["#till", data_line, data_line, trailer][line_no]], [None, "", " #"]
            ),
        }

    def job_categories(self, row_id: int) -> dict:
        return {
            "category_name": TEXTS[row_id + 3],
            "category_class": row_id % 2,
            "category_type": row_id,
        }

    def job_definitions(self, row_id: int) -> dict:
        return {
            "job_id": row_id,
            "job_uid": self.randbytes(self.mostly([16], [0, 15, 17])),
            "job_name": self.mostly(["load", "\t"], [None, "", "  "]),
            "enabled": self.mostly([1], [0, 2]),
            "category_name": self.choice(TEXTS),
            "start_step_id": self.mostly([1, 2], [None, 9]),
            "store_code": self.choice(["S1", "s1", "S9"]),
        }

    def job_steps(self, row_id: int) -> dict:
        return {
            "job_id": row_id // 2,
            "step_id": self.mostly([row_id % 2 + 1], [1, 3]),
            "on_success_action": self.mostly([3, 3, 1], [None, 7, 2]),
            "on_fail_action": self.mostly([2, 3, 1], [None, 2, 2]),
        }

    def job_schedules(self, row_id: int) -> dict:
        return {
            "schedule_id": row_id,
            "job_id": self.key(64),
            "enabled": self.mostly([1], [0]),
            "freq_type": self.mostly([4], [None, 8]),
            "freq_interval": self.mostly([1, 2, 7], [None, 0, -1, 2**31 - 1]),
            "freq_subday_type": self.mostly([1], [None, 4]),
            "active_start_date": self.mostly(DATE_CODES, BAD_DATE_CODES),
            "active_end_date": self.mostly(DATE_CODES, BAD_DATE_CODES),
            "active_start_time": self.mostly(TIME_CODES, BAD_TIME_CODES),
            "active_end_time": self.mostly(TIME_CODES, BAD_TIME_CODES),
            "schedule_uid": self.choice(UUIDS + BAD_UUIDS),
        }

    def step_outcomes(self, row_id: int) -> dict:
        run_ts = at("2016-06-25 12:00") + self.randrange(12) * DAY / 2
        started_at = run_ts + self.choice([0, 1, 2]) * DAY / 2
        return {
            "outcome_id": row_id,
            "job_id": self.key(64),
            "run_ts": run_ts,
            "step_id": self.choice([-1, 1, 2, 3, 3, 4]),
            "started_at": started_at,
            "ended_at": started_at + self.choice([*TIME_OFFSETS, 3 * DAY]),
            "error_number": self.mostly([0, None], [1, -1]),
            "return_code": self.mostly([0, None], [1]),
        }

    def trial_jobs(self, row_id: int) -> dict:
        return self.job_definitions(row_id + 30)

    def trial_steps(self, row_id: int) -> dict:
        return self.job_steps(row_id + 58)

    def customer(self, row_id: int) -> dict:
        nation_key = self.optional_key(6)
        return {
            "c_custkey": row_id,
            "c_nationkey": nation_key,
            "c_mktsegment": self.choice(TEXTS),
        }

    def nation(self, row_id: int) -> dict:
        return {
            "n_nationkey": row_id,
            "n_name": f"N{row_id}",
            "n_regionkey": row_id % 3,
        }

    def region(self, row_id: int) -> dict:
        return {"r_regionkey": row_id, "r_name": f"R{row_id}"}

    def part(self, row_id: int) -> dict:
        return {"p_partkey": row_id, "p_type": self.choice(TEXTS)}

    def orders(self, row_id: int) -> dict:
        ordered_at = self.mostly([self.moment()], [None])
        return {
            "o_orderkey": row_id,
            "o_custkey": self.optional_key(22),
            "o_orderdate": ordered_at,
        }

    def lineitem(self, row_id: int) -> dict:
        non_finite_values = [None, float("nan"), float("inf"), float("-inf")]
        return {
            "l_orderkey": self.key(44),
            "l_partkey": self.optional_key(22),
            "l_extendedprice": self.mostly([row_id / 4], non_finite_values),
            "l_discount": self.mostly([None, 0.25, 1.0], non_finite_values),
        }

    def rows(
        self, make_row: Callable[[int], dict], count: int, num_duplicates: int = 0
    ) -> list[dict]:
        rows = [make_row(row_id) for row_id in range(-2, count - 2)]
        rows += self.choices(rows, k=num_duplicates)
        self.shuffle(rows)
        return rows


def write_edge_case_feeds(folder: Path, seed: int) -> str:
    """Generate and write all feeds, and return the directory path."""
    generator = EdgeCaseFeedGenerator(seed)
    feed_sizes = {
        "client_records": (400, 40),
        "product_records": (200, 20),
        "territories": (22,),
        "order_headers": (300,),
        "order_lines": (900, 150),
        "line_corrections": (250, 30),
        "till_exports": (400,),
        "job_categories": (5,),
        "job_definitions": (60,),
        "job_steps": (116, 4),
        "job_schedules": (70,),
        "step_outcomes": (900, 90),
        "customer": (20,),
        "nation": (6,),
        "region": (4,),
        "part": (20,),
        "orders": (40,),
        "lineitem": (300, 30),
        "trial_jobs": (40,),
        "trial_steps": (84, 3),
    }
    rows_by_feed = {
        name: generator.rows(getattr(generator, name), *size)
        for name, size in feed_sizes.items()
    }
    return write_feeds(folder, **rows_by_feed)
