"""Generate a small snapshot covering the edge cases that the table schemas allow.

All data is synthetic, including the malformed lines and resolver answers.
"""

import itertools
import random
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pathcast.sources import tables

START = 1_711_000_000
BIG = 2**40
HOURLY_CLAUSE = "HOUR(FROM_UNIXTIME(unix_time))"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EVENTS = tables.Table(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
)

_REGISTRIES = {
    tables.STATUSES: [(7, "Enabled"), (3, "Disabled"), (5, "enabled")],
    tables.ARCHIVES_REGISTRY: [
        (1, "throughput", 7),
        (2, "udprate", 7),
        (4, "UDPRate ", 5),
    ],
    tables.GROUPS_REGISTRY: [
        (1, "byTime", "0", 0),
        (2, "byHour", HOURLY_CLAUSE, 2),
        (3, "byShift", f"{HOURLY_CLAUSE} DIV 8", 99),
        (4, "unparsable", "HOUR(", 2),
        (5, "unknownColumn", "HOUR(FROM_UNIXTIME(stamp))", 2),
        (6, "dividesByZero", "7 DIV (unix_time % 2)", 0),
    ],
    tables.MODELS_REGISTRY: [
        (1, "ets", 1, 1, 7, 5),
        (2, "ets", 1, 2, 7, 5),
        (3, "drift", 1, 3, 7, -2),
        (4, "median", 2, 1, 7, 1),
        (5, "mean", 2, 2, 3, 9),
        (6, "Smooth", 2, 1, 7, 1),
        (7, "mean", 2, 4, 7, 8),
        (8, "smooth", 2, 6, 3, 8),
        (9, "mean", 4, 1, 7, 0),
    ],
    tables.REGISTRY_REQUESTS: [
        (1, "add_archive", None, "  ", None, None, None, None, None),
        (2, "add_archive", None, " Überrate", None, None, None, None, None),
        (3, "add_archive", None, "überrate", None, None, None, None, None),
        (4, "ADD_ARCHIVE", None, "other", None, None, None, None, None),
        (5, "add_group", None, None, "byNothing", "", 0, None, None),
        (6, "add_group", None, None, "BYTIME ", "1", 0, None, None),
        (7, "add_model", " Mean ", "udprate ", "BYTIME", None, None, " ENABLED", 0),
        (8, "add_model", "smooth", "udprate", "byTime", None, None, "Enabled", 1),
        (9, "add_model", "drift", "throughput", "byTime", None, None, "on", 1),
        (10, "check_model", "MEAN", "udprate", "byTime", None, None, None, None),
        (11, "check_model", None, None, None, None, None, None, None),
        (12, "check_model", "ets", "throughput", "byHour", None, None, None, None),
        (13, "drop_model", "median ", "UDPRATE", "bytime", None, None, None, None),
        (14, "drop_model", "mean", "udprate", "byTime", None, None, None, None),
    ],
}

_NODE_NAMES = [
    None,
    "reache",
    "Ärzte.test",
    "a\\b.test",
    'q"uote.test',
    "B.test",
    "b.test",
]
_NODE_IDS = [*range(1, 9), *range(11, 16)]
_NODES = [
    *(
        (n, 1 + n // 10, f"2001:db8::a{n % 10}", _NODE_NAMES[n % 7])
        for n in _NODE_IDS
        if n != 6
    ),
    (6, 1, "2001:DB8:A00:7::c0 ", "b.test"),
    (20, 1, "2001:DB8::A2", "2001:DB8::A2"),
    (21, 1, "", None),
]
_ADDRESSES = [f"2001:db8::a{n}" for n in (1, 1, 1, 2, 2, 3, 4)] + [
    " 2001:DB8::A2 ",
    "192.0.2.7",
    "192.0.2.8 ",
    " ",
]
_RESOLVER_ANSWERS = [
    ("2001:DB8::A1 ", datetime(2024, 1, 2), "points to\tfirst.example.\r\n"),
    ("2001:db8::a1", datetime(2024, 1, 1), "points to older.example."),
    ("2001:db8::a2", None, "points to undated.example."),
    ("2001:db8::a4", datetime(2024, 1, 1), "a lone dot ."),
    ("2001:db8::a5", datetime(2024, 1, 1), None),
    ("2001:db8::a5", datetime(2024, 1, 1), "X."),
    ("2001:db8::a7", datetime(2024, 1, 1), "not found in zone.example."),
    ("2001:db8::a8", datetime(2024, 1, 1), "no servers could be reached"),
    ("192.0.2.7", datetime(2024, 1, 1), "points to seven.example.\n"),
]


def write_edge_case_snapshot(folder):
    """Write every table of the snapshot into ``folder``."""
    rng = random.Random(7)
    measurements = _generate_measurements(rng)
    forecasts, links = _generate_forecasts_and_links(rng, measurements)
    staged_rows = _generate_staged_rows(rng, measurements)
    rows_by_table = {
        **_REGISTRIES,
        tables.NODES: _NODES,
        tables.RESOLVER_ANSWERS: _RESOLVER_ANSWERS * 2,
        tables.MEASUREMENTS: measurements,
        tables.FORECASTS: forecasts,
        tables.FORECAST_MAP: links,
        tables.STAGED_ROWS: staged_rows,
        tables.DROP_LINES: _generate_drop_lines(rng, staged_rows, measurements),
        _EVENTS: _generate_events(rng),
        **_generate_node_alias_rows(rng, measurements, forecasts, links),
    }
    write_snapshot(folder, rows_by_table, rng)


def write_snapshot(folder, rows_by_table, rng):
    """Write each table's rows to ``<table>.parquet`` in random order."""
    for table, rows in rows_by_table.items():
        columns = [column.split() for column in table.ddl.split(",")]
        schema = pa.schema(
            (n, _ARROW_TYPES[dtype]) for n, dtype in columns if n not in table.derived
        )
        shuffled = [dict(zip(schema.names, row)) for row in rng.sample(rows, len(rows))]
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), folder / f"{table.name}.parquet"
        )


def _generate_measurements(rng):
    """Generate skewed measurements, including late-arriving rows.

    One path holds half the rows, and many of those share a timestamp.
    """
    paths = [
        (1, 1, 2, 1200),
        (2, 11, 12, 300),
        (1, 0, 2, 14),
        (1, 1, 20, 15),
        (1, 3, 25, 12),
    ]
    path_keys = [(1, *pair) for pair in itertools.permutations(range(2, 9), 2)][:30]
    path_keys += [(2, *pair) for pair in itertools.permutations(range(12, 16), 2)] + [
        (3, 1, 2)
    ]
    lengths = itertools.cycle([1, 9, 10, 10, 11, 13, 14, 15, 18, 19, 20, 41, 45])
    paths += [(*path, length) for path, length in zip(path_keys, lengths)]
    value_fns = [
        lambda n: rng.choice([None, 0.0, 3e6] + [rng.randrange(2000) * 5e5] * 9),
        lambda n: 1e8 * rng.uniform(0.5, 1.5),
        lambda n: 2.5e6,
        lambda n: max(4e8 - 3e7 * n, 0.0),
        lambda n: 0.0,
    ]
    arrivals = []
    for (archive, src, dst, length), value_fn in zip(paths, itertools.cycle(value_fns)):
        time = START
        is_active = length > 100 or rng.random() < 0.5
        for n in range(length):
            if not 400 < n < 600:
                time += rng.choice([0, 1, 300, 300, 301, 302, 1500]) * (
                    1 if length > 100 else 9
                )
            delay = rng.choice([0] * 9 + [rng.randrange(40_000)])
            stored_time = 0 if rng.random() < 0.003 else time
            is_new = is_active and rng.random() < 0.15
            row = (
                archive,
                stored_time,
                rng.choice([src, dst]),
                src,
                dst,
                value_fn(n),
                f"k{n}",
            )
            arrivals.append((time + delay, (*row, is_new)))
    arrivals.sort(key=lambda arrival: arrival[0])
    return [(BIG + 3 * i, *row) for i, (_, row) in enumerate(arrivals)]


def _generate_forecasts_and_links(rng, measurements):
    """Generate forecasts and the links that map them to measurements.

    Links can stop anywhere in a series, even before its tenth row, and some are orphaned.
    """
    forecasts, links = [], set()
    set_ids_by_archive = {1: [1, 2, 3, 77], 2: [4, 5, 7], 3: [1]}
    span_by_series = {}
    for row_id, archive, time, _, src, dst, measure, _, _ in measurements:
        for set_id in set_ids_by_archive[archive]:
            span = span_by_series.setdefault(
                (set_id, src, dst), rng.choice([0, 2, 5, 5, 25, 25, 90])
            )
            if time > START + span * 10_000 or rng.random() < 0.5:
                continue
            hour = time // 3600 % 24
            block = {2: hour, 3: hour // 8, 5: hour}.get(set_id, 0) + (
                rng.random() < 0.02
            )
            is_pending = rng.random() < 0.1
            fcast = rng.choice([None, 0.0, 1.5e6, 2.5e6, 2.1 * (measure or 1), 7e8])
            origins = [None, time, time, time - 1, time + 10**6]
            last_time = rng.choice(origins) if is_pending else None
            seq = rng.choice([1, 2, 3, 4] * 9 + [300])
            forecast_id = BIG + 2 * len(forecasts)
            forecast = (set_id, fcast, src, dst, last_time, block, is_pending, 10, seq)
            forecasts.append((forecast_id, *forecast))
            if rng.random() < 0.9:
                links.add((rng.choice([0] + [row_id] * 20), forecast_id))
            if rng.random() < 0.02:
                links |= {(row_id, forecast_id - 2), (row_id, forecast_id + 100_001)}
    return forecasts, [(BIG + i, *link) for i, link in enumerate(sorted(links))]


def _generate_node_alias_rows(rng, measurements, forecasts, links):
    """Generate rows that use alternative address spellings for three nodes.

    Some rows duplicate an existing measurement, and some collide with an existing ID.
    """
    nodes = [
        (-1, 1, "2001:DB8::A1", "one"),
        (30, 1, " 2001:db8::a2", None),
        (31, 1, " ", None),
    ]
    nodes += [(32, 1, "192.0.2.99", None), (3, 1, "2001:DB8::A4", None)]
    aliases = {1: [1, -1], 2: [20, 30]}
    alias_measurements, alias_links = [], []
    for row_id, archive, time, *node_ids, measure, mkey, is_new in rng.sample(
        measurements, 300
    ):
        alias_row_id = row_id + rng.choice([-1, 0, 1])
        node_ids = [rng.choice(aliases.get(node, [node, 32])) for node in node_ids]
        alias_measurements.append(
            (
                alias_row_id,
                archive,
                time,
                *node_ids,
                measure,
                rng.choice([mkey, "K"]),
                is_new,
            )
        )
        forecast_ids = [link[2] for link in links if link[1] == row_id] + [
            rng.choice(forecasts)[0]
        ]
        alias_links += [
            (alias_row_id, forecast_id) for forecast_id in set(forecast_ids)
        ]
    alias_forecasts = [
        (row[0] + 1, *row[1:3], row[3], 30, *row[5:]) for row in forecasts[:40]
    ]
    rows_by_table = {
        tables.NODES: nodes,
        tables.MEASUREMENTS: alias_measurements,
        tables.FORECASTS: alias_forecasts,
        tables.FORECAST_MAP: [
            (BIG + 5 - n, *link) for n, link in enumerate(alias_links)
        ],
    }
    return {
        replace(table, name=f"stray_{table.name}"): rows
        for table, rows in rows_by_table.items()
    }


def _generate_test_key(rng, measurements):
    """Return a network test key, either new or taken from an existing measurement."""
    if rng.random() < 0.15:
        ip_by_node = {node_id: node_ip for node_id, _, node_ip, _ in _NODES}
        _, archive, time, *nodes, _, mkey, _ = rng.choice(
            measurements[::2] + measurements[-99:]
        )
        return (
            archive,
            time,
            *(ip_by_node.get(node, "192.0.2.9") for node in nodes),
            mkey,
        )
    time = rng.choice([0, START + 900] + [START + 500_000 + 600 * n for n in range(60)])
    mkey = rng.choice(["k", "k", "K", " k ", "", 'a,"b"', "schlüssel\\"])
    return (rng.choice([1, 1, 2]), time, *rng.choices(_ADDRESSES, k=3), mkey)


def _generate_staged_rows(rng, measurements):
    first_id = measurements[-40][0]
    test_keys = dict.fromkeys(_generate_test_key(rng, measurements) for _ in range(400))
    return [
        (first_id + i, *test_key, rng.choice([None, 0.0, 5e8]), rng.random() < 0.6)
        for i, test_key in enumerate(test_keys)
    ]


def _generate_drop_lines(rng, staged_rows, measurements):
    """Generate valid, duplicate and malformed drop file lines.

    Line IDs interleave across files from the same hour and are not monotonic across hours.
    """
    measures = ["9e8", "900000000", "+.5E+3", "7.", "-4", "-0"]
    measures += ["", "NaN", "1e999", " 5", "5d", "0x1"]
    malformed = [
        "",
        "   ",
        "time,a,b,c,rate,key",
        "17110000001,a,b,c,1,k",
        "-5,a,b,c,1,k",
        "# note",
    ]
    malformed += [
        " 5,a,b,c,1,k",
        "٥,a,b,c,1,k",
        "5,a,b",
        "5,a,b,c",
        "failed: " + "x," * 30_000,
    ]
    malformed += ['5,a,b,c,1,"long,key"' + ",more" * 30_000]
    test_keys = [row[1:7] for row in staged_rows[:40]] + [
        _generate_test_key(rng, measurements) for _ in range(400)
    ]
    lines = [(rng.choice([1, 2]), text) for text in malformed]
    for archive, time, *addresses, mkey in (
        rng.choices(test_keys, k=700) + [test_keys[-1]] * 300
    ):
        fields = [str(time), *addresses, rng.choice(measures), mkey]
        fields += rng.choice([[], ["extra"]])
        quote_all = rng.random() < 0.3
        quoted = (
            '"' + f.replace('"', '""') + '"' if quote_all or "," in f else f
            for f in fields
        )
        lines.append((archive, ",".join(quoted)))
    drop_times = [
        datetime(2024, 3, 31, 1, 40) + timedelta(hours=n, microseconds=n)
        for n in range(4)
    ]
    rng.shuffle(lines)
    return [
        (BIG + n, archive, rng.choice(drop_times), text)
        for n, (archive, text) in enumerate(lines)
    ]


def _generate_events(rng):
    edge_case_values = [None, -1.0, float("nan"), float("inf"), -0.0]
    timestamps = [datetime(2024, 1, 1) + timedelta(minutes=n) for n in range(40)]
    events = [
        (
            rng.randrange(300),
            rng.choice([None, *timestamps]),
            rng.choice([None, 1, 1, 1, 1, 2, 3]),
            rng.choice([None, "view", "view", "view", "View"]),
            rng.choice(edge_case_values + [rng.uniform(0, 9)] * 20),
        )
        for _ in range(700)
    ]
    return events + events[:60] + [(*event[:4], 1.25) for event in events[:30]]
