"""Small synthetic input tables with as many data quality issues as their schemas allow.

Values are sampled from short lists, so ties, duplicates and boundary cases are common, and one hot key holds a
third of the rows. The malformed JSON and CSV inputs are intentional.
"""

import json
import math
import random
from datetime import timedelta

from tests.support import (
    CSV_HEADER,
    asset,
    make_date_row,
    day,
    fact,
    make_lookup_row,
    make_timestamp,
    make_payload_row,
    make_stage_row,
    make_upload_row,
)

_COINS = [
    "a",
    "A",
    "a ",
    "",
    "é",
    "￮",
    "😀",
    *(f"coin-{number}" for number in range(14)),
]
_TEXTS = [
    "x",
    "X",
    " x ",
    "",
    " ",
    'say "hi", twice',
    "two\r\nlines",
    "back\\slash",
    "Énergie",
    "énergie",
    None,
]
_INVALID_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
_AMOUNTS = [
    *_INVALID_AMOUNTS,
    1e-12,
    0.8,
    1.0,
    1.0,
    1.2,
    2.5,
    2.5,
    7.0,
    10.0,
    123456.789,
    1e15,
]
_RANKS = [None, 1, 1, 2, 7, -(2**63), 2**63 - 1]
_STAGE_DAYS = [-2, -1, 0, 1, 2, 3, 5, 6, 31, 32]
_STATUSES = [200] * 8 + [304, 399, 400, 503, None]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_stage": _generate_stage_rows(rng),
        "snapshot_fact": _generate_fact_rows(rng),
        "asset_dim": _generate_assets(rng),
        "date_dim": _generate_dates(),
        "market_payloads": _with_duplicates(_generate_payloads(rng), rng),
        "coin_profiles": _with_duplicates(_generate_lookups(rng), rng),
        "snapshot_files": _uploads(rng),
    }


def _random_coin_id(rng: random.Random) -> str:
    return "hot" if rng.random() < 1 / 3 else rng.choice(_COINS)


def _with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_measures(rng: random.Random) -> dict:
    names = (
        "price_usd",
        "price_change_percentage_24h",
        "market_cap_usd",
        "volume_24h_usd",
    )
    return {name: rng.choice(_AMOUNTS) for name in names} | {
        "market_cap_rank": rng.choice(_RANKS)
    }


def _generate_stage_rows(rng: random.Random) -> list[dict]:
    delays = [
        timedelta(seconds=value)
        for value in (-0.5, 0, 60, 60, 60.5, 86400, 86400.000001, 86401, 3e6)
    ]
    rows = []
    for _ in range(700):
        day_offset = rng.choice(_STAGE_DAYS)
        fetched_at = make_timestamp(
            day_offset, minutes=rng.choice([-1, 0, 30, 30, 59.99, 60, 600, 1439])
        )
        coin_id, snapshot_day = (
            None if rng.random() < 0.05 else value
            for value in (_random_coin_id(rng), day_offset)
        )
        name_fields = {
            "symbol": rng.choice(_TEXTS),
            "name": rng.choice([*_TEXTS[3:5], None, coin_id, coin_id]),
        }
        values = _random_measures(rng) | name_fields | {"fetched_at": fetched_at}
        for _ in range(rng.choice([1, 1, 2])):
            rows.append(
                make_stage_row(
                    coin_id,
                    snapshot_day,
                    loaded_at=fetched_at + rng.choice(delays),
                    **values,
                )
            )
    # A chain of ids in random order, each sharing one normalised name with the next.
    for step, number in enumerate(rng.sample(range(12), 12)):
        coin_id = f"moved-{number}"
        rows += [
            make_stage_row(coin_id, 1, name=f"Step {step}"),
            make_stage_row(coin_id, 2, name=f" STEP {step + 1}"),
        ]
    return rows + [make_stage_row("never-dated", None), make_stage_row(None, 40)]


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    rows = []
    day_offsets = [
        day_offset for day_offset in range(-70, 4) if day_offset not in (-40, -39, -10)
    ]
    for asset_key in range(1, 16):
        price = 10.0 ** rng.randint(-6, 4)
        market_cap = 10.0 ** rng.choice([3, 3, 3, 4, 6, 9, 24])
        for day_offset in day_offsets[
            rng.choice([0, 0, 5, 30]) : rng.choice([None, None, -4, 45])
        ]:
            if asset_key != 3 and rng.random() < (0.3 if asset_key == 4 else 0.95):
                price *= math.exp(rng.gauss(0, 0.05))
            valid_measures = {
                "price_usd": price * rng.choice([1] * 40 + [10, 0.1]),
                "market_cap_usd": market_cap * rng.choice([1, 1, 2]),
                "volume_24h_usd": rng.choice([1.0, 1.0, 2.0, 3.0, 9.0]),
            }
            for _ in range(
                8 if asset_key == 1 else rng.choice([0] + [1] * 12 + [2, 3])
            ):
                values = _random_measures(rng) | valid_measures
                if rng.random() < 0.15:
                    values[rng.choice(list(valid_measures))] = rng.choice(
                        [*_INVALID_AMOUNTS, price * 1.5]
                    )
                date_key = rng.choice([day_offset] * 20 + [day_offset + 1, 999])
                insert_ts = make_timestamp(day_offset, hours=rng.choice([1, 1, 2]))
                rows.append(
                    fact(
                        asset_key,
                        day_offset,
                        date_key=date_key,
                        insert_ts=insert_ts,
                        **values,
                    )
                )
    cloned_asset_rows = [
        row | {"asset_key": 16} for row in rows if row["asset_key"] == 2
    ]
    prior_year_rows = [
        fact(3, day_offset, 2 + math.sin(day_offset), market_cap_usd=5.0)
        for day_offset in range(-375, -325)
    ]
    orphan_rows = [fact(17, 1), fact(18, 2, None), fact(18, 70, -1.0)]
    return (
        _with_duplicates(rows + cloned_asset_rows, rng) + prior_year_rows + orphan_rows
    )


def _generate_assets(rng: random.Random) -> list[dict]:
    key_mappings = [
        *enumerate(["hot", *_COINS[:12]], start=1),
        (16, "a"),
        (5, "coin-9"),
        (5, "A"),
        (1, "hot"),
        (40, "gone"),
    ]
    return [
        asset(
            key,
            coin_id,
            symbol=rng.choice(_TEXTS),
            name=rng.choice([*_TEXTS, coin_id]),
            category=rng.choice(["", "", "Old", None]),
            launch_date=rng.choice([None, day(-900)]),
            insert_ts=make_timestamp(rng.choice([-70, -60])),
        )
        for key, coin_id in key_mappings
    ]


def _generate_dates() -> list[dict]:
    regular_rows = [
        make_date_row(day_offset)
        for day_offset in range(-70, 4)
        if day_offset not in (-20, -1)
    ]
    return regular_rows + [
        make_date_row(3, date_key=50),
        make_date_row(3),
        make_date_row(-5, date_key=-6, is_weekend=True),
    ]


def _generate_payloads(rng: random.Random) -> list[dict]:
    numbers = [
        0,
        -3,
        1,
        2,
        2.5,
        1e-7,
        12345678901234567890123,
        7.25,
        9,
        None,
        "12",
        "NaN",
        True,
        [1],
        {"usd": 1},
    ]
    edge_case_bodies = [
        None,
        "",
        "[]",
        " [ ] ",
        "null",
        '{"id":"a"}',
        '[{"id":"a"}',
        '[{"id":"a"},5]',
        '[{"id":"a"},null]',
    ]
    edge_case_bodies += [
        '[{"id":"a"}] trailing',
        "<html>busy</html>",
        "[{'id':'a'}]",
        '[[{"id":"a"}]]',
    ]

    def generate_item(day_offset: int) -> dict:
        fields = {
            name: rng.choice(numbers)
            for name in ("current_price", "market_cap", "total_volume", "high_24h")
        }
        fields |= {name: rng.choice([*_TEXTS, 5, False]) for name in ("symbol", "name")}
        fields["id"] = rng.choice([_random_coin_id(rng)] * 8 + [None, 7])
        fields["market_cap_rank"] = rng.choice([*_RANKS, 1.5, "1", 2**63])
        if day_offset > 3:
            fields |= {
                "circulating_supply": rng.choice(numbers),
                "ID": "other",
                'odd "name"': {},
            }
        return dict(
            rng.sample(list(fields.items()), len(fields) - rng.choice([0, 0, 0, 1]))
        )

    def generate_body(day_offset: int) -> str | None:
        if day_offset == 6 or rng.random() < 0.2:
            return rng.choice(edge_case_bodies)
        items = [generate_item(day_offset) for _ in range(rng.randint(1, 12))]
        return json.dumps(
            items, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    return [
        make_payload_row(
            day_offset,
            generate_body(day_offset),
            vs_currency=rng.choice(["usd", "usd", "usd", "eur", "eur", "USD"]),
            page=rng.randint(1, 2),
            fetched_at=make_timestamp(
                day_offset, minutes=rng.choice([0, 0, 5, 10, 10.001, 15, 1500])
            ),
            http_status=rng.choice(_STATUSES),
        )
        for day_offset in (2, 3, 4, 5, 6)
        for _ in range(45)
    ]


def _generate_lookups(rng: random.Random) -> list[dict]:
    edge_case_categories = [
        None,
        [],
        "Meme",
        {"main": "Meme"},
        [None, "x"],
        ["x", 5],
        [["x"]],
    ]
    dates = [
        None,
        "2020-02-29",
        "2021-02-29",
        "2015",
        "2015-7-1",
        " 2015-07-01",
        "2015-07-01T00:00",
        20150701,
    ]

    def generate_body() -> str | dict | None:
        if rng.random() < 0.15:
            return rng.choice(
                [
                    None,
                    "",
                    "[]",
                    "null",
                    "{}",
                    '{"categories":["x"]',
                    '[{"categories":["x"]}]',
                ]
            )
        categories = (
            rng.choice(edge_case_categories)
            if rng.random() < 0.4
            else rng.choices(_TEXTS[:-1], k=4)
        )
        return {
            "id": "other",
            "categories": categories,
            "genesis_date": rng.choice([*dates, "2019-05-05"] * 2),
        }

    return [
        make_lookup_row(
            _random_coin_id(rng),
            generate_body(),
            fetched_at=make_timestamp(rng.choice(_STAGE_DAYS), minutes=30),
            http_status=rng.choice(_STATUSES),
        )
        for _ in range(70)
    ]


def _uploads(rng: random.Random) -> list[dict]:
    texts = [
        "a",
        "a",
        " a ",
        "é",
        '"a,b"',
        '"say ""hi"""',
        '"two\r\n\r\nlines"',
        "",
        '""',
    ]
    numbers = ["1", "2", "-2.5", "+.5", "3.", "1.2e-05", "", '""', '"4"'] * 5
    numbers += ["n/a", " 1", "NaN", "1d", '"1\n"', "1e"]
    ranks = ["1", "+2", "007", ""] * 5 + ["1.0", "1e3", str(2**63)]
    dates = ["2024-01-01", "2024-01-02", '"2024-02-29"'] * 5 + [
        "",
        "2023-02-29",
        "2024-1-1",
        "2024-01",
        "2024-01-01 ",
    ]
    headers = [CSV_HEADER] * 8 + [
        CSV_HEADER.replace("name", '"name"'),
        CSV_HEADER.upper(),
        CSV_HEADER + ",",
        "\n" + CSV_HEADER,
        "a,,b",
    ]

    def generate_record() -> str:
        cells = [
            *rng.choices(texts, k=3),
            *rng.choices(numbers, k=4),
            rng.choice(ranks),
            rng.choice(dates),
        ]
        return ",".join(rng.choice([cells] * 12 + [cells[:3], [*cells, ""], [], [" "]]))

    def generate_csv() -> str:
        lines = [
            rng.choice(headers),
            *(generate_record() for _ in range(rng.choice([0, 1, 2, 12]))),
        ]
        newline = rng.choice(["\n", "\r\n"])
        return newline.join(lines + lines[1:2]) + rng.choice(
            ["", newline, newline + newline]
        )

    names = [f"raw/file_{number}.csv" for number in range(25)] + [
        "raw/FILE_1.csv",
        "raw",
        "../up.csv",
        "",
        "é f.gz",
    ]
    files = [
        make_upload_row(
            rng.choice(names + names[:1] * 15), generate_csv(), rng.randint(1, 4)
        )
        for _ in range(90)
    ]
    return files + [
        make_upload_row("raw/empty.csv", ""),
        make_upload_row("raw/blank.csv", "\r\n\n"),
    ]
