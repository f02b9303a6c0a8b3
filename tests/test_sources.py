"""Tests for lossless round trips through CSV snapshots and the raw data lake, and for JSON parsing."""

import itertools
import math
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from quotemart.schemas import SNAPSHOT_COLUMNS
from quotemart.sources import exports
from quotemart.sources.lake import fetch_object, publish_uploads, read_as_uploads
from quotemart.sources.listings import listing_items, parse_responses
from quotemart.sources.profiles import parse_profiles
from quotemart.sources.snapshots import read_snapshots, write_snapshots
from tests.support import (
    CSV_HEADER,
    day,
    make_dataframe,
    make_lookup_row,
    make_payload_row,
    make_stage_row,
    collect_sorted_rows,
    make_upload_row,
)


@pytest.mark.parametrize("write", [write_snapshots, exports.export_snapshots])
def test_snapshot_round_trip_preserves_edge_case_strings_and_numbers(
    spark, tmp_path, write
):
    characters = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "﻿",
        " ",
        "😀",
    ]
    texts = {"".join(parts) for parts in itertools.product(characters, repeat=3)} - {
        ""
    } | {"null", "x" * 300_000}
    numbers = itertools.cycle(
        [
            None,
            0.1 + 0.2,
            5e-324,
            1.7976931348623157e308,
            -0.0,
            math.inf,
            -math.inf,
            math.nan,
        ]
    )
    stage_df = make_dataframe(
        spark,
        "raw_stage",
        [
            make_stage_row(text, 1, next(numbers), name=text, symbol=None)
            for text in texts
        ],
    )
    write(stage_df, str(tmp_path))
    restored_rows = collect_sorted_rows(read_snapshots(spark, str(tmp_path)))
    assert list(map(repr, restored_rows)) == list(
        map(repr, collect_sorted_rows(stage_df, *SNAPSHOT_COLUMNS))
    )


def test_snapshot_is_partitioned_by_date_with_header_and_empty_fields_for_nulls(
    spark, tmp_path
):
    stage_df = make_dataframe(
        spark,
        "raw_stage",
        [
            make_stage_row("é", 1, 2.5, symbol="", name=None),
            make_stage_row("undated", None),
        ],
    )
    write_snapshots(stage_df, str(tmp_path))
    (file,) = tmp_path.glob("date=2024-01-01/*.csv")
    assert file.read_text(encoding="utf-8") == f"{CSV_HEADER}\né,,,2.5,,,,,2024-01-01\n"


def test_write_snapshots_overwrites_only_matching_date_partitions(spark, tmp_path):
    write_snapshots(
        make_dataframe(
            spark, "raw_stage", [make_stage_row("kept", 1), make_stage_row("old", 2)]
        ),
        str(tmp_path),
    )
    write_snapshots(
        make_dataframe(spark, "raw_stage", [make_stage_row("new", 2)]), str(tmp_path)
    )
    assert collect_sorted_rows(read_snapshots(spark, str(tmp_path)), "coin_id") == [
        ("kept",),
        ("new",),
    ]
    assert collect_sorted_rows(
        read_snapshots(spark, str(tmp_path), [day(2)]), "coin_id"
    ) == [("new",)]


@pytest.mark.parametrize(
    # Both files are corrupted on purpose.
    "content",
    [
        CSV_HEADER.replace("symbol,name", "name,symbol") + "\na,,,1,,,,,2024-01-01\n",
        CSV_HEADER + "\na,,,n/a,,,,,2024-01-01\n",
    ],
    ids=["swapped header", "bad number"],
)
def test_read_snapshots_raises_on_corrupt_file(spark, tmp_path, content):
    (tmp_path / "date=2024-01-01").mkdir()
    (tmp_path / "date=2024-01-01" / "part.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_snapshots(spark, str(tmp_path)).collect()


def test_lake_stores_exact_bytes_of_latest_object_version(spark, tmp_path):
    lake_dir = tmp_path / "a lake"
    publish_uploads(
        make_dataframe(
            spark, "snapshot_files", [make_upload_row("raw/a.csv", "first")]
        ),
        str(lake_dir),
    )
    versions = [
        make_upload_row("raw/a.csv", "é\r\nlatest", on=3),
        make_upload_row("raw/a.csv", "late but older", on=2),
    ]
    publish_uploads(make_dataframe(spark, "snapshot_files", versions), str(lake_dir))
    assert [file.read_bytes() for file in (lake_dir / "raw").iterdir()] == [
        "é\r\nlatest".encode()
    ]


def test_object_names_cannot_cause_path_traversal_or_collisions(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    names = [
        "../up.csv",
        f"{tmp_path}/absolute.csv",
        "raw",
        "raw/a.csv",
        "raw//a.csv",
        "raw/a.csv/b",
        "",
        "x" * 999,
    ]
    names += ["date=2024-01-01/a.csv", "a b.csv", "é.csv", "_a.csv", "~hashed/a"]
    publish_uploads(
        make_dataframe(
            spark, "snapshot_files", [make_upload_row(name, name) for name in names]
        ),
        str(lake_dir),
    )
    assert list(tmp_path.iterdir()) == [lake_dir]
    assert [
        fetch_object(spark, str(lake_dir), name).decode() for name in names
    ] == names
    assert collect_sorted_rows(
        read_as_uploads(spark, str(lake_dir)), "object_name", "content"
    ) == [(n, n) for n in sorted(names)]


def test_export_skips_unchanged_files_and_truncates_surplus_shards(spark, tmp_path):
    def export_and_read_files(rows: list[dict]) -> dict[str, tuple]:
        with patch.object(exports, "SHARD_BYTES", 400):
            exports.export_snapshots(
                make_dataframe(spark, "raw_stage", rows), str(tmp_path)
            )
        return {
            file.name: (file.read_text(), file.stat().st_mtime_ns)
            for file in sorted(tmp_path.iterdir())
        }

    rows = [
        make_stage_row("other", 1),
        *(make_stage_row(f"coin-{i}", 2) for i in range(30)),
    ]
    first_export = export_and_read_files(rows)
    shards = ["01_00000", "02_00000", "02_00001", "02_00002"]
    assert list(first_export) == [
        f"crypto_snapshot_2024-01-{shard}.csv" for shard in shards
    ]
    assert export_and_read_files(rows[::-1]) == first_export
    unchanged_shard, updated_shard, *truncated_shards = export_and_read_files(
        [make_stage_row("a", 2)]
    ).values()
    assert (unchanged_shard, updated_shard[0]) == (
        next(iter(first_export.values())),
        f"{CSV_HEADER}\na,sym,Name,1.0,,,,,2024-01-02\n",
    )
    assert [content for content, _ in truncated_shards] == [f"{CSV_HEADER}\n"] * 2


def test_publishing_one_shard_preserves_other_shards_for_same_date(spark, tmp_path):
    source_dir = tmp_path / "source"
    lake_dir = tmp_path / "lake"
    source_dir.mkdir()
    for shard in (0, 1):
        (source_dir / f"crypto_snapshot_2024-01-01_{shard}.csv").write_text(str(shard))
    exports.publish_files(spark, str(source_dir), str(lake_dir), pattern="*_0.csv")
    exports.publish_files(
        spark, str(source_dir / "crypto_snapshot_2024-01-01_1.csv"), str(lake_dir)
    )
    exports.publish_files(spark, str(source_dir), str(lake_dir), pattern="*_0.csv")
    assert sorted(file.read_text() for file in (lake_dir / "raw").iterdir()) == [
        "0",
        "1",
    ]


def test_publish_preserves_directories_and_rejects_multiple_files_per_destination(
    spark, tmp_path
):
    source_dir = str(tmp_path / "source")
    lake_dir = str(tmp_path / "lake")
    write_snapshots(
        make_dataframe(
            spark, "raw_stage", [make_stage_row("a", 1), make_stage_row("b", 2)]
        ),
        source_dir,
    )
    with pytest.raises(ValueError, match="several files"):
        exports.publish_files(spark, source_dir, lake_dir, "one.csv")
    assert exports.publish_files(spark, source_dir, lake_dir).count() == 2
    exports.publish_files(spark, source_dir, lake_dir, "one.csv", dates=[day(2)])
    assert fetch_object(spark, lake_dir, "one.csv").endswith(b"2024-01-02\n")
    assert collect_sorted_rows(
        exports.read_files(spark, f"{lake_dir}/one.csv"), "object_name"
    ) == [("one.csv",)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    body = [
        {"id": 5, "name": "Five", "current_price": "n/a", "market_cap": 2},
        {"current_price": 1.5, "id": "b"},
        {},
    ]
    items_df = listing_items(
        make_dataframe(spark, "market_payloads", [make_payload_row(1, body)])
    )
    assert collect_sorted_rows(
        items_df, "position", "coin_id", "name", "price_usd", "market_cap_usd"
    ) == [
        (1, None, "Five", None, 2.0),
        (2, "b", None, 1.5, None),
        (3, None, None, None, None),
    ]


def test_json_with_trailing_content_is_malformed(spark):
    # All bodies are corrupted on purpose.
    suffixes = [
        '],"x":[1',
        ',"x":[]',
        ',"value":[]',
        "}}",
        '},"members":{"value":[]',
        ",[]",
        " x",
    ]
    payloads_df = make_dataframe(
        spark,
        "market_payloads",
        [make_payload_row(1, '[{"id":"x"}]' + suffix) for suffix in suffixes],
    )
    assert collect_sorted_rows(parse_responses(payloads_df), "outcome") == [
        ("malformed",)
    ] * len(suffixes)
    lookups_df = make_dataframe(
        spark,
        "coin_profiles",
        [
            make_lookup_row("a", '{"categories":["bad"]}' + suffix)
            for suffix in suffixes
        ],
    )
    assert parse_profiles(lookups_df).isEmpty()


def test_nested_object_with_duplicate_keys_nulls_only_the_affected_field(spark):
    duplicate_key_json = '{"x":1,"x":2}'
    body = f'[{{"id":"a","current_price":{duplicate_key_json},"market_cap_rank":3}},{{"id":"b","name":"2","current_price":2.5}}]'
    items_df = listing_items(
        make_dataframe(spark, "market_payloads", [make_payload_row(1, body)])
    )
    assert collect_sorted_rows(
        items_df, "coin_id", "name", "price_usd", "market_cap_rank"
    ) == [
        ("a", None, None, 3),
        ("b", "2", 2.5, None),
    ]
    profile = make_lookup_row(
        "a",
        f'{{"categories":["Art",{duplicate_key_json},["x"],1],"genesis_date":"2024-01-02"}}',
    )
    assert collect_sorted_rows(
        parse_profiles(make_dataframe(spark, "coin_profiles", [profile])),
        "categories",
        "launch_date",
    ) == [(["Art", None, None, None], day(2))]
