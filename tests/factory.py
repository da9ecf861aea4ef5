"""Test data factories. All accounts, repositories and malformed lines are synthetic."""

import gzip
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sproutline.sources.dataset import TABLE_SCHEMAS


def event(
    created_at,
    type="PushEvent",
    repo=None,
    actor=None,
    file_name="events.json",
    **fields,
):
    """Build an event record; ``repo`` and ``actor`` are IDs."""
    return {
        "type": type,
        "created_at": (
            format_iso_timestamp(created_at)
            if isinstance(created_at, datetime)
            else created_at
        ),
        "repo": (
            None
            if repo is None
            else {"id": repo, "name": fields.pop("repo_name", None)}
        ),
        "actor": (
            None if actor is None else {"id": actor, "login": fields.pop("login", None)}
        ),
        "file_name": file_name,
        **fields,
    }


def creation(created_at, description=None, **fields):
    payload = {"ref_type": "repository", "description": description}
    return event(created_at, "CreateEvent", payload=payload, **fields)


def creation_line(created_at, **fields):
    return json.dumps(
        {k: v for k, v in creation(created_at, **fields).items() if k != "file_name"}
    )


def format_iso_timestamp(timestamp):
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def make_arrow_table(records, schema):
    """Build an Arrow table from dicts or tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def make_df(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_events_df(spark, records):
    return make_df(spark, records, TABLE_SCHEMAS["archive_events"])


def make_lines_df(spark, files):
    """Build an ``archive_lines`` DataFrame from a mapping of file names to their lines."""
    file_lines = [(name, line) for name, lines in files.items() for line in lines]
    records = [(line_id, *row) for line_id, row in enumerate(file_lines)]
    return make_df(spark, records, TABLE_SCHEMAS["archive_lines"])


def write_dataset(folder, **tables):
    """Write every dataset table as Parquet; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_files(folder, files):
    """Write files from a mapping of names to lines, compressing those that end in ``.gz``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        Path(folder, name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )


def list_visible_files(folder):
    """Return the sorted paths of all files under a folder that Spark would read."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return sorted(
        p for p in paths if all(s[0] not in "._" for s in p.relative_to(folder).parts)
    )


def read_files(folder):
    """Read lines under a folder, keyed by ``file`` partition value, else shard or file path."""
    files = {}
    for path in list_visible_files(folder):
        rel_path = path.relative_to(folder)
        partitions = dict(part.split("=") for part in rel_path.parent.parts)
        name = partitions.get("file") or str(
            rel_path.parent if partitions else rel_path
        )
        files.setdefault(name, []).extend(path.read_bytes().decode().split("\n")[:-1])
    return files


# Synthetic timestamps that must all be treated as undated.
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2019-01-05",
    "2019-01-05 10:00:00",
    "2019-01-05T10:00:00",
    "2019-01-05T10:00:00.5Z",
    "2019-01-05T24:00:00Z",
    "2019-01-05T10:00:60Z",
    "2019-01-05T10:00:00Z\n",
    " 2019-01-05T10:00:00Z",
    "2019-01-05T10:00:00+0100",
    "2019-02-29T10:00:00Z",
    "0000-01-01T00:00:00Z",
    "2019/01/05 10:00:00 -0800",
]

_EDGE_CASE_FILE_NAMES = [
    "",
    "retry.json",
    "_hidden.json",
    ".dotted.json",
    "../outside.json",
    "sp ace+plus%41 [x]{y}:é.json",
    "2019-01-05-24.json",
    "2019-02-30-1.json",
    "2019-01-05-3.JSON",
    "2019-01-05-3.json.gz",
    "2019-01-05-3.json.part-7",
    "2019-01-05x.json",
    "old2019-01-05-3.json",
]

_CREATION_FIELDS = '"type":"CreateEvent","created_at":"2019-01-05T03:00:00Z"'
_CREATION_JSON = f'{{{_CREATION_FIELDS},"payload":{{"ref_type":"repository"}}}}'

# Synthetic lines: blank, deliberately corrupted, or unusual but valid.
EDGE_CASE_LINES = [
    "",
    " \t ",
    "gateway timed out",
    "null",
    "42",
    '"repository"',
    "{}",
    f" \t{_CREATION_JSON} ",
    f"{_CREATION_JSON}\r",
    f"[{_CREATION_JSON}]",
    f"{_CREATION_JSON}{_CREATION_JSON}",
    f"{_CREATION_JSON},{_CREATION_JSON}",
    f"{_CREATION_JSON} trailing",
    f"{_CREATION_JSON}]",
    _CREATION_JSON[:-1],
    _CREATION_JSON.replace('"', "'"),
    _CREATION_JSON.replace("repository", "r\\u0065pository").replace(
        "payload", "p\\u0061yload"
    ),
    f'{{{_CREATION_FIELDS},"payload":{{"ref_type":"repository"}},"repo":{{"id":oops}}}}',
    f'{{{_CREATION_FIELDS},"payload":"repository"}}',
    f'{{{_CREATION_FIELDS},"payload":"{{\\"ref_type\\":\\"repository\\"}}"}}',
    f'{{"payload":[{{"ref_type":"repository"}}],{_CREATION_FIELDS}}}',
    f'{{{_CREATION_FIELDS},"payload":{{}},"other":{{"payload":{{"object":"repository"}}}}}}',
    f'{{"actor":"plain","repo":{{"id":"7"}},"id":12,{_CREATION_JSON[1:]}',
    f'{{"repo":{{"id":1.5}},"org":[1],"public":"true","id":true,{_CREATION_JSON[1:]}',
    f'{{"repo":{{"id":99999999999999999999,"name":"big"}},"actor":{{"id":3}},{_CREATION_JSON[1:]}',
    '{"Type":"CreateEvent","type":7,"created_at":false,"payload":{"object":1,"Object":null}}',
    '{"id":{"a":1},"payload":{"description":["x"],"commits":[1,{"sha":2},null]},"public":true}',
    '{"id":"{1}","payload":{"description":"[a] \\"id\\":{\\n","commits":"[1]"},"org":{"id":5}}',
    '{"payload":{"commits":{"sha":"a"},"é":1.5e3,"😀":true,"～":[],"a,b":{},"":null},"id":null}',
    '{"payload":{"commits":[{"author":"plain","sha":"a"},{"sha":"b"}],"issue":3},"repo":{"id":-4}}',
]


def make_edge_case_tables(seed=0, n_events=2500):
    """Generate a dataset with many ties, duplicates, gaps, nulls and malformed values."""
    rng = random.Random(seed)
    days = [
        date(2018, 10, 1) + timedelta(days=n) for n in range(128) if rng.random() < 0.85
    ]
    days += [day - timedelta(days=364) for day in days[50:90]] + [date(2016, 2, 29)]
    events = [_make_edge_case_event(rng, days) for _ in range(n_events)]
    events += (
        _make_burst_events()
        + _make_boundary_events()
        + _make_fork_cycles()
        + rng.sample(events, n_events // 20)
    )

    event_lines = [
        (e["file_name"], _to_json_line(rng, e))
        for e in rng.sample(events, n_events // 5)
    ]
    file_names = ["2019-01-05-3.json", "2019-01-05-03.json", "2018-11-20.json"]
    file_lines = event_lines + [
        (name, line) for name in file_names for line in EDGE_CASE_LINES
    ]
    file_lines += [(name, _CREATION_JSON) for name in _EDGE_CASE_FILE_NAMES] + [
        ("2018-12-02-5.json", "cut {")
    ]
    file_lines += _make_refresh_margin_lines() + _make_declining_volume_files()
    rng.shuffle(file_lines)
    file_lines += [("2018-12-03-5.json", line) for line in ("first line lost", "{}")]
    line_ids = sorted(rng.sample(range(-(2**61), 2**61), len(file_lines)))

    hours = [f"{day}-{hour}" for day in days for hour in range(24)]
    saved_urls = [
        _make_edge_case_url(rng, h)
        for h in hours
        if h < "2019-01-04" and rng.random() < 0.95
    ]
    saved_urls += ["bundle2016-02-29.json", "x/2018-12-02-5.json.gz"] + rng.sample(
        saved_urls, 30
    )
    pending_urls = [
        _make_edge_case_url(rng, hour)
        for hour in hours
        if "2019-01-02" < hour < "2019-01-09"
    ]
    todo_paths = [
        "a/2019-01-0*",
        " b/2019-01-0*\t",
        "2019-01-05*",
        "*-1*.json",
        "",
        " ",
        "c/",
        "re?ry*",
    ]
    todo_paths += [
        "2018_11*",
        "2018%",
        "RETRY.json",
        "*[x]{y}*",
        "_hidden.json",
        "1999*",
        "*\\*",
    ]
    last_stored = date(2018, 12, 27)
    return {
        "archive_events": events,
        "archive_lines": [
            (line_id, *row) for line_id, row in zip(line_ids, file_lines)
        ],
        "saved_urls": list(enumerate(saved_urls)),
        "coming_urls": list(enumerate(pending_urls + pending_urls[:9])),
        "todo_paths": list(enumerate(todo_paths)),
        "stored_daily": _make_edge_case_series(
            rng, [d for d in days if d < last_stored] + [last_stored]
        ),
        "stored_weekly": _make_edge_case_series(
            rng, _days_to_timestamps(days[::5]), counts=[None, 0, 4, 90]
        ),
        "stored_monthly": _make_edge_case_series(rng, _days_to_timestamps(days[::20])),
    }


def _make_edge_case_event(rng, days):
    day = rng.choice(days)
    event_time = datetime(day.year, day.month, day.day, rng.choice([0, 1, 9, 10, 23]))
    event_time += timedelta(seconds=rng.choice([0, 0, 1, 600, 3599]))
    file_time = event_time + timedelta(
        days=rng.choice([0] * 12 + [-2, -1, 1, 7, 8, 40])
    )
    file_names = [f"{file_time:%Y-%m-%d}-{file_time.hour}.json"] * 16 + [
        f"{file_time:%Y-%m-%d-%H}.json"
    ]
    file_names += [f"{file_time:%Y-%m-%d}.json", rng.choice(_EDGE_CASE_FILE_NAMES)]
    utc_offset = rng.choice(["Z"] * 8 + ["-08:00", "+05:30", "+00:00"])
    ref_types = ["repository"] * 3 + [None] * 3 + ["branch", "tag", "", "Repository"]
    words = [
        "Data",
        "data",
        "tool",
        "v2",
        "naïve",
        "café",
        "Привет",
        "数据",
        "😀",
        "a_b",
        "x-1\n",
    ]

    def random_id(limit):
        return rng.choice([None, 1, 1, 1, *rng.sample(range(-3, limit), 8)])

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    commits = [
        maybe_null({"sha": maybe_null(str(rng.randrange(900)))})
        for _ in range(rng.randrange(3))
    ]
    payload = {
        "object": rng.choice(ref_types),
        "ref_type": rng.choice(ref_types),
        "description": maybe_null(
            " ".join(rng.choices(words, k=3) + [f"w{rng.randrange(40)}"])
        ),
        "commits": maybe_null(commits),
        "action": rng.choice(["opened", "closed", "Closed", None]),
        "issue": maybe_null({"id": random_id(200)}),
        "forkee": maybe_null({"id": random_id(300)}),
    }
    event_types = (
        ["CreateEvent"] * 6
        + ["PushEvent"] * 5
        + ["IssuesEvent", "WatchEvent", "ForkEvent"]
    )
    return {
        "id": maybe_null(str(random_id(3000))),
        "type": rng.choice(event_types + ["Event", "createevent", "PushEvent ", None]),
        "created_at": (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.05
            else event_time.isoformat() + utc_offset
        ),
        "public": rng.choice([True, True, True, False, None]),
        "repo": maybe_null(
            {"id": random_id(300), "name": maybe_null("o/" + rng.choice("ab😀～"))}
        ),
        "actor": maybe_null({"id": random_id(250), "login": maybe_null("someone")}),
        "org": rng.choice([None, {"id": random_id(9), "login": "org"}]),
        "payload": maybe_null(payload),
        "file_name": rng.choice(file_names),
    }


def _make_burst_events():
    """Build creation bursts around midnight, with gaps at and just over ten minutes."""
    start = datetime(2018, 12, 31, 23, 29, 59)
    return [
        creation(
            start + timedelta(seconds=gap * n), repo=1000 + n % n_repos, actor=actor
        )
        for actor, gap, n_repos in [
            (901, 600, 6),
            (902, 601, 6),
            (903, 0, 5),
            (904, 30, 4),
        ]
        for n in range(6)
    ]


def _make_boundary_events():
    """Build boundary-value push delays, bulk creations with no actor, and a duplicate event ID."""
    created_at = datetime(2018, 11, 15, 12)
    records = [creation(created_at)] * 6 + [
        event(created_at, event_type, id="tied") for event_type in (None, "WatchEvent")
    ]
    for repo, delay in enumerate(
        [3600, 3601, 86400, 86401, 30 * 86400, 30 * 86400 + 1], start=3000
    ):
        records += [
            creation(created_at, repo=repo),
            event(created_at + timedelta(seconds=delay), repo=repo),
        ]
    return records


def _make_refresh_margin_lines():
    """Build creations inside the refresh window, in files dated one and two days outside it."""
    days = ["2018-12-25", "2018-12-26", "2019-02-03", "2019-02-04"]
    return [(f"{day}-7.json", creation_line("2019-01-20T00:00:00Z")) for day in days]


def _make_declining_volume_files():
    """Build files for the same hour of each day: eight lines for a week, then two, then one."""
    sizes = enumerate([8] * 7 + [2, 1], start=10)
    return [
        (f"2018-10-{day}-15.json", "{}") for day, size in sizes for _ in range(size)
    ]


def _make_fork_cycles():
    edges = [(2001, 2002), (2002, 2003), (2003, 2001), (2003, 2004), (2005, 2005)]
    return [
        event(None, "ForkEvent", repo=a, payload={"forkee": {"id": b}})
        for a, b in edges
    ]


def _to_json_line(rng, record):
    fields = [
        (k, v)
        for k, v in record.items()
        if k != "file_name" and (v or rng.random() < 0.5)
    ]
    rng.shuffle(fields)
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)


def _make_edge_case_url(rng, date_hour):
    day, hour = date_hour.rsplit("-", 1)
    edge_case_urls = [
        f" https://mirror.example.net/{day}-{int(hour):02d}.json.gz\t",
        f"prefix{date_hour}.json.gz",
        f"http://data.example.org/{date_hour}.json",
        f"http://data.example.org/{day}-24.json.gz",
        f"http://data.example.org/{date_hour}.JSON.GZ",
        "http://data.example.org/2019-02-30-1.json.gz",
        "",
    ]
    return (
        rng.choice(edge_case_urls)
        if rng.random() < 0.05
        else f"http://data.example.org/{date_hour}.json.gz"
    )


def _make_edge_case_series(rng, periods, counts=(0, 5, 10, 10, 1234567)):
    rates = [0.0, 0.0, 1.0, 0.0625, 0.1875, -0.0004, -1 / 3, 12.5, None]
    rates += [math.nan, math.inf, -math.inf]
    sampled_periods = (
        [period for period in periods if rng.random() < 0.8]
        + periods[-3:]
        + [None, None]
    )
    return [
        (period, rng.choice(counts), rng.choice(rates)) for period in sampled_periods
    ]


def _days_to_timestamps(days):
    return [datetime(day.year, day.month, day.day, 23, 30) for day in days]
