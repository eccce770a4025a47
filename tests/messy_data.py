"""A small synthetic dataset, deliberately corrupted to contain far more data quality issues than real data."""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    MOST_PLAYED,
    make_entry_file,
    make_feed_file,
    make_feed_payload,
    format_feed_time,
    march_time,
    make_snapshot,
)

_PADDING = ("", " ", "\t", "\u00a0", "\u3000\n")
_GENRES = ("Pop", "Rock", "pop", "Söl", "Music", "", None)
_RELEASE_DATES = (
    "2026-02-20",
    "2025-03-10",
    "2026-03-12",
    "2019-07-04",
    "2026-02-30",
    "2026",
    "2026-3-1",
    "",
    None,
)
_BAD_FEED_TIMES = (
    None,
    None,
    "",
    "Mon, 30 Feb 2026 05:00:00 +0000",
    "Mon, 9 Mar 2026 ",
    "9 Mar 2026 05:00:00 +0000",
)
_BAD_LOAD_TIMES = (
    "",
    "not-a-time",
    "2026-13-40T02:30:00+00:00",
    "2026-03-10",
    "2026-03-10T24:00:00Z",
)


def _make_track_details(track_id: str | None) -> dict:
    numeric_id = int(track_id or 0)
    return {
        "track_name": f"Song {numeric_id % 50}",
        "artist_id": str(numeric_id % 10),
        "artist_name": f"Band {numeric_id % 10} ♪",
        "primary_genre": _GENRES[numeric_id % 10 % len(_GENRES)],
        "release_date": _RELEASE_DATES[numeric_id % len(_RELEASE_DATES)],
        "content_advisory_rating": (None, "Explict", "Explicit", "Clean", "explict")[
            numeric_id % 5
        ],
        "kind": "songs",
        "chart_title": "List | daily",
    }


def _format_load_time(load_time: datetime, rng: Random) -> str:
    utc_iso = load_time.isoformat()
    local_iso = (load_time - timedelta(hours=7)).isoformat()
    return rng.choice(
        [f"{utc_iso}.250000+00:00", f"{utc_iso}Z", f"{local_iso}-07:00", str(load_time)]
    )


def _corrupt_row(row: dict, rng: Random) -> dict:
    corruptions = [
        {
            rng.choice(
                [
                    "track_id",
                    "track_name",
                    "artist_id",
                    "artist_name",
                    "primary_genre",
                    "country",
                ]
            ): None
        },
        {
            "track_name": rng.choice(_PADDING)
            + row["track_name"].upper()
            + rng.choice(_PADDING)
        },
        {"track_name": rng.choice([" ", f"Song {rng.randrange(50)}"])},
        {"artist_id": rng.choice(["", "3"]), "primary_genre": "\tJazz "},
        {"rank": rng.choice([0, -2, 1, 1, 3, 30, 60])},
    ]
    return row | rng.choice(corruptions) if rng.random() < 0.15 else row


def _corrupt_load(rows: list[dict], snapshot_time: datetime, rng: Random) -> list[dict]:
    reload_fields = {
        "ingested_at": _format_load_time(snapshot_time + timedelta(days=5), rng),
        "feed_updated": format_feed_time(snapshot_time, 330),
    }
    corruptions = [
        rows + rows,
        rows
        + [
            row | reload_fields | {"country": f" {row['country'].upper()}\t"}
            for row in rows
        ],
        rows + [rows[0] | {"rank": len(rows) + 1}],
        rows[:2],
        [row | {"track_id": None} for row in rows],
        *[
            [row | {"feed_updated": text} for row in rows]
            for text in rng.sample(_BAD_FEED_TIMES, 1)
        ],
        *[
            [row | {"ingested_at": text} for row in rows]
            for text in rng.sample(_BAD_LOAD_TIMES, 1)
        ],
        [row | {"chart_type": f"\u00a0{row['chart_type']} "} for row in rows],
    ]
    return [
        _corrupt_row(row, rng)
        for row in (rng.choice(corruptions) if rng.random() < 0.4 else rows)
    ]


def _make_chart_rows(
    country: str, chart_type: str, first_track_id: int, is_dirty: bool, rng: Random
) -> list[dict]:
    rows = []
    snapshot_time = datetime(2026, 2, 22, 5, 30) + timedelta(days=rng.randrange(3))
    while snapshot_time < march_time(16):
        min_track_id = first_track_id + (snapshot_time - datetime(2026, 2, 22)).days
        track_ids = [
            str(n)
            for n in sorted(
                rng.sample(range(min_track_id, min_track_id + 13), 11), reverse=True
            )
        ]
        track_ids.sort(key=lambda track_id: int(track_id) * rng.choice([1, 1, 1, 0.9]))
        load_time = snapshot_time + timedelta(
            hours=rng.choice([2, 2, 2, 2, 2, 90, 300])
        )
        metadata = {
            "country": country,
            "chart_type": chart_type,
            "ingested_at": _format_load_time(load_time, rng),
        }
        snapshot = make_snapshot(
            snapshot_time,
            track_ids,
            feed_updated=format_feed_time(snapshot_time, rng.choice([0, 0, -480, 60])),
            **metadata,
        )
        snapshot = [row | _make_track_details(row["track_id"]) for row in snapshot]
        rows += _corrupt_load(snapshot, snapshot_time, rng) if is_dirty else snapshot
        snapshot_time += timedelta(hours=rng.choice([12, 24, 24, 24, 36, 48]))
    return rows


def _make_raw_entries(rng: Random) -> list[dict]:
    rows = []
    for i, country in enumerate(["us", "ca", "mx", "de", "at", "jp"]):
        rows += _make_chart_rows(
            country, MOST_PLAYED, 10 + 2 * i + 14 * (i // 3), i % 2 == 0, rng
        )
    rows += _make_chart_rows(
        "us", "most-shared-songs", 60, True, rng
    ) + _make_chart_rows("de", "most-shared-songs", 61, False, rng)
    rows += [
        row | {"country": cloned_country}
        for row in rows
        if row["country"] == "ca"
        for cloned_country in ("ca-2", "ca-3")
    ]
    rows += make_snapshot(march_time(3), ["10", "11"], country="once") + make_snapshot(
        march_time(14), ["12"], country="new"
    )
    rows += make_snapshot(march_time(4), ["10"], country="ends") + make_snapshot(
        march_time(11), [None], country="ends"
    )
    rows += make_snapshot(march_time(14), [None], country="ends") + make_snapshot(
        march_time(4), ["10"], country="bad", feed_updated="?"
    )
    rng.shuffle(rows)
    return rows


def _make_feed_files() -> list[dict]:
    genre_lists = [
        [{"name": "Music"}, {"name": "Pop"}],
        [{"name": "Music"}],
        [{"genreId": "7"}, {"name": "Pop"}],
        [],
        None,
    ]
    edge_case_results = [
        {"id": 7 + i, "name": " é\u2028 ", "genres": genres, "new": {}}
        for i, genres in enumerate(genre_lists)
    ]
    valid_payload = make_feed_payload(march_time(20), ["30", "31"], "ca")
    file_specs = [
        ("ca", march_time(15, 9), make_feed_payload(march_time(15, 7), ["30"], "ca")),
        ("ca", march_time(29), valid_payload),
        ("ca", march_time(29, 15), make_feed_payload(march_time(29), ["32"], "ca")),
        ("ca", march_time(30, 4), make_feed_payload(march_time(29), ["33"], "ca")),
        (
            "once",
            march_time(3, 20),
            make_feed_payload(march_time(3, 19), ["1"], "once"),
        ),
        (
            "new_land",
            march_time(17),
            make_feed_payload(march_time(17), ["1", "2"], "nl"),
        ),
        (
            "new_land",
            march_time(18),
            make_feed_payload(march_time(18), ["2", "3"], " NL"),
        ),
        ("stale", march_time(17), make_feed_payload(march_time(17), ["1"], "st")),
        ("stale", march_time(18), make_feed_payload(march_time(17), ["1"], "st")),
        (
            "odd",
            march_time(17),
            make_feed_payload(
                march_time(17), [*edge_case_results, None, 5, [1]], "odd"
            ),
        ),
        ("nowhere", march_time(17), make_feed_payload(march_time(17), ["1"], None)),
    ]
    invalid_payloads = [
        "",
        "<html>busy</html>",
        valid_payload[:-9],
        valid_payload + "}",
        valid_payload + valid_payload,
        f"[{valid_payload}]",
        "null",
        "{}",
    ]
    invalid_feeds = [
        3,
        *[
            {"country": "de", "results": results}
            for results in ([], None, {"id": "1"}, "[1]")
        ],
    ]
    invalid_payloads += [json.dumps({"feed": feed}) for feed in invalid_feeds]
    file_specs += [
        ("de", march_time(28, hour), payload)
        for hour, payload in enumerate(invalid_payloads, start=7)
    ]
    files = [make_feed_file(*spec) for spec in file_specs]
    file_names = (
        "top_songs_ca_copy.json",
        "top_songs_ca_1.json.tmp",
        "Top_songs_ca_1.json",
        "top_songs_plain.json",
    )
    return files + [files[1] | {"file_name": name} for name in file_names]


def _make_entry_files() -> list[dict]:
    rows = make_snapshot(march_time(30), ["1", "2\u2028"])
    edge_case_rows = [rows[0], "", " \t", rows[0], {"extra": [1]}]
    edge_case_rows += [rows[1] | {"rank": rank} for rank in ("2", 2.5, None, True)]
    date_rollover_time = "2026-03-03T22:30:00-08:00"
    files = [
        make_entry_file("us", march_time(30), edge_case_rows, "\r\n"),
        make_entry_file("us", march_time(30, 13), rows),
        make_entry_file(
            "upper", march_time(30), make_snapshot(march_time(30), ["1"], country="US")
        ),
        make_entry_file(
            "once", march_time(3), make_snapshot(march_time(3), ["1"], country="once")
        ),
        make_entry_file(
            "west",
            march_time(3),
            make_snapshot(
                march_time(3), ["1"], country="once", ingested_at=date_rollover_time
            ),
        ),
        make_entry_file("us", march_time(31), rows)
        | {"file_name": "chart_entries_us_1.jsonl.tmp"},
    ]
    first_row_overrides = [{"country": None}, {"chart_type": None}]
    first_row_overrides += [
        {"ingested_at": "2026-03-31T10:00:00"},
        {"ingested_at": "soon"},
    ]
    invalid_contents = [
        [],
        ["", " "],
        [rows[0], json.dumps(rows[1])[:-5]],
        [rows[0], "[1]"],
        [json.dumps(rows[0]) + " x"],
    ]
    invalid_contents += [
        [rows[0] | override, rows[1]] for override in first_row_overrides
    ]
    return files + [
        make_entry_file("de", march_time(31, hour), lines)
        for hour, lines in enumerate(invalid_contents)
    ]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Return the four input tables as keyword arguments for ``write_data_folder``."""
    rng = Random(seed)
    lookups = [
        {
            "lookup_id": lookup_id,
            "country": rng.choice(
                ["us", "us", " US\t", "ca", "de", "once", "zz", None]
            ),
            "chart_type": rng.choice(
                [
                    MOST_PLAYED,
                    MOST_PLAYED,
                    MOST_PLAYED,
                    f" {MOST_PLAYED}",
                    "most-shared-songs",
                    None,
                ]
            ),
            "snapshot_date": (
                date(2026, 2, 18) + timedelta(days=rng.randrange(35))
                if lookup_id % 20
                else None
            ),
        }
        for lookup_id in range(200)
    ]
    return {
        "raw": _make_raw_entries(rng),
        "feeds": _make_feed_files(),
        "entry_files": _make_entry_files(),
        "lookups": lookups,
    }
