"""Random exports drawn from low-cardinality values, so edge cases and their combinations are common.

All names, email addresses and corrupt files here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable
from datetime import timedelta
from decimal import Decimal

from moundmart.sources.schemas import ACCOUNTS, FILE_ARCHIVE, GAMES, PITCHES, SITUATIONS
from tests.samples import RESULT_CODES, PITCH_TYPE_CODES, Rows, hour, format_save_time

NAN, INF = float("nan"), float("inf")

OWNERS = ["ann", "bob", "cy", "dee", "ann||Pat"]
NAMES = ["Pat", "Bo", "Kim Lee", "カイ ソラ"]
DAYS = [
    "2023-12-31",
    "2024-02-29",
    "2024-08-01",
    "2024-08-02",
    "2024-08-07",
    "2024-08-08",
]

EDGE_CASE_NAMES = [
    None,
    "",
    "?",
    "left",
    "right",
    "PAT ",
    "Ｐａｔ",
    "Pát",
    "ｶｲ　ｿﾗ",
    "Bo||left",
    " ",
]
EDGE_CASE_NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    -0.5,
    2.9,
    19.0,
    2**31 - 0.5,
    2.0**31,
    -(2**31) - 0.9,
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "１２",
        "3\n",
        "\t3",
        "1 2",
        ".",
    ),
    *(
        " 3 ",
        "+3",
        "3.",
        ".5",
        "-1.5",
        "1.2e2",
        "1E-2",
        "99999999999",
        "1e999",
        "-2147483648",
    ),
]
EDGE_CASE_DAYS = [
    *(None, "", "2024/05/19", "2023-02-29"),
    *("2024-8-1", "2024-08-01 ", "2024-08-01T00:00", "2024"),
]
EDGE_CASE_TIMES = [
    *(None, "", "2024-08-10T05:00:00Z"),
    *("2024-02-30T05:00:00.000Z", "2024-08-10T24:00:00.000Z", "zzz"),
]
EXTRA_FIELDS = [
    {"appBuild": 1.5},
    {"odd name.`": {"deep": [1]}},
    {"Email": "b@example.invalid"},
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, Rows]:
        hours = [0, 0, 0, 1, 3, 6, 7, 9, 22, 23]
        return {
            GAMES: self.deliveries("g", 15, self.game, hours),
            SITUATIONS: self.deliveries("s", 160, self.situation, hours),
            PITCHES: self.deliveries("p", 700, self.pitch, hours),
            ACCOUNTS: self.deliveries("a", 12, self.account, [*hours, 18], most=8),
            FILE_ARCHIVE: self.landed_files(),
        }

    def pick(
        self,
        common_values: Iterable,
        rare_values: Iterable = (None,),
        rare_probability: float = 0.08,
    ):
        return self.random.choice(
            list(
                rare_values
                if self.random.random() < rare_probability
                else common_values
            )
        )

    def number(self, *range_args: int) -> float | None:
        return self.pick(map(float, range(*range_args)), EDGE_CASE_NUMBERS, 0.04)

    def game(self) -> dict:
        team_args = (["Owls", "Elks"], [None, "", "left||Owls", "left"], 0.25)
        return {
            "firstAttackTeam": self.pick(*team_args),
            "secondAttackTeam": self.pick(*team_args),
            "date": self.pick(DAYS, EDGE_CASE_DAYS, 0.2),
            "firstAttackMember": self.pick(
                [[{"battingOrder": 1.0, "name": "Bo"}], [], None]
            ),
            "pk": "g#1",
        }

    def situation(self) -> dict:
        hand_args = (["left", "right"], [None, None, "", "Right"], 0.2)
        return {
            "gameId": self.pick((f"g{n}" for n in range(16)), [None, ""]),
            "pitcher": self.pick(NAMES[:2], EDGE_CASE_NAMES, 0.3),
            "throw": self.pick(*hand_args),
            "batter": self.pick(NAMES, EDGE_CASE_NAMES, 0.3),
            "bat": self.pick(*hand_args),
            "topOrBottom": self.pick(["top", "bottom"], [None, "", "Top"]),
            "title": self.pick(["1st", "", None, 'say "hi",\\\r\n\t⚾😀 ~1~ ' * 3]),
            "inning": self.number(1, 4),
            "outCounts": self.number(3),
            "runner": self.pick(["0", "1.0", "3", "7.0", "8"], EDGE_CASE_TEXTS),
            "firstAttackTeamScore": self.number(4),
            "secondAttackTeamScore": self.number(4),
            "detailsForNextBatter": self.pick(
                [None, {"battingOrder": 2.0, "memo": "[1]"}]
            ),
        }

    def pitch(self) -> dict:
        locations = [
            {"x": Decimal("1.10"), "y": None},
            {"x": Decimal(0), "y": Decimal("-9999.99")},
        ]
        target = self.pick([None, *locations])
        tags = self.pick([None, [], [None], ['"低め"', None, "", "a|b"]])
        situations = range(170)
        edge_case_types = [None, "", "hook ", "unrecorded", "a>b"]
        return {
            "situationId": self.pick(
                (f"s{n}" for n in situations), [None, "", *["s0"] * 3], 0.2
            ),
            "breakingBall": self.pick(["fastball", *PITCH_TYPE_CODES], edge_case_types),
            "pitchResult": self.pick(RESULT_CODES, [None, "", "appFault", "FlyOut"]),
            "strikes": self.number(3),
            "balls": self.number(4),
            "sequence": self.number(6),
            "speed": self.pick(["118", "119.0", "120.9", "121"], EDGE_CASE_TEXTS, 0.2),
            "pitchXPosition": self.number(-70, 370),
            "pitchYPosition": self.number(-70, 370),
            "pitchInfo": self.pick([None, {"target": target, "tags": tags}]),
        }

    def account(self) -> dict:
        usernames = [f"user{n}" for n in range(9)]
        emails = [" ", "a@example.invalid", "A@example.invalid", "ace"]
        return {
            "username": self.pick([None, "", " ", "ace", "Ace"], usernames, 0.3),
            "email": self.pick([None, ""], emails, 0.3),
            "pk": "u#1",
        }

    def item(self, item_id: str, fields: dict, hour_offset: float) -> dict:
        export_lag = timedelta(minutes=self.random.choice([-10, 0, 30, 60, 61, 500]))
        updated_at = self.pick(
            [format_save_time(hour(hour_offset) - export_lag)], EDGE_CASE_TIMES
        )
        timestamps = {"updatedAt": updated_at, "export_hour": hour(hour_offset)}
        return {"id": item_id, "owner": self.pick(OWNERS), **fields, **timestamps}

    def deliveries(
        self,
        prefix: str,
        num_ids: int,
        make_fields: Callable[[], dict],
        hours: list[int],
        most: int = 3,
    ) -> Rows:
        """Generate up to `most` exports per id, with updates, redeliveries, stale replays and duplicates."""
        rows = []
        for index in range(num_ids):
            delivered_rows = []
            for hour_offset in sorted(
                set(self.random.choices(hours, k=self.random.randint(1, most)))
            ):
                new_version = self.item(f"{prefix}{index}", make_fields(), hour_offset)
                row = self.pick(
                    [new_version], delivered_rows, 0.3 if delivered_rows else 0
                )
                delivered_rows += [
                    row | {"export_hour": hour(hour_offset)}
                ] * self.pick([1], [2, 3])
            rows += delivered_rows
        self.random.shuffle(rows)
        return rows

    def landed_item(self, prefix: str, fields: dict) -> dict:
        item_id = self.pick((f"{prefix}{n}" for n in range(8, 30)), [None, 7, True])
        item = self.item(item_id, fields, 24) | self.pick([{}], EXTRA_FIELDS, 0.3)
        payload = {}
        for name, value in item.items():
            if name == "export_hour" or self.random.random() < 0.1:
                continue
            if isinstance(value, float):
                json_value = value if abs(value) < INF else "NaN"
                value = self.pick([json_value], [*EDGE_CASE_TEXTS, True, [1]], 0.2)
            elif name in ("speed", "runner"):
                value = self.pick(
                    [value], [3, 118.5, 99999999999.0, False, {"a": [1, "b"]}], 0.3
                )
            payload[self.pick([name], [name.upper()], 0.05)] = value
        return payload

    def landed_body(self, table: str, all_cut_off: bool) -> str:
        make_fields = {
            GAMES: self.game,
            SITUATIONS: self.situation,
            PITCHES: self.pitch,
            ACCOUNTS: self.account,
        }[table]
        items = [
            self.landed_item(table[0], make_fields())
            for _ in range(self.random.randint(1, 6))
        ]
        body = json.dumps(
            items, indent=2, ensure_ascii=self.random.random() < 0.5, default=float
        )
        single_object = json.dumps(items[0], default=float)
        edge_case_bodies = [
            "",
            " [ ]\n",
            body[:-9],
            body + " x",
            body + body,
            single_object,
            "[1]",
            "[null]",
        ]
        return body[:-1] if all_cut_off else self.pick([body], edge_case_bodies, 0.25)

    def landed_files(self) -> Rows:
        files = []
        for file_id in self.random.sample(range(1000), 90):
            table = self.random.choice([GAMES, SITUATIONS, PITCHES, ACCOUNTS])
            hour_offset = self.random.choice([24, 25, 26])
            files.append(
                {
                    "file_id": file_id,
                    "table_name": table,
                    "export_hour": hour(hour_offset),
                    "file_path": f"{table}/{file_id}.json",
                    "body": self.landed_body(
                        table, all_cut_off=(table, hour_offset) == (ACCOUNTS, 26)
                    ),
                }
            )
        return files
