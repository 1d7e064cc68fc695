"""A small crawl archive of edge-case rows. All data, including the malformed lines, is synthetic."""

import random
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.sources.archive import SCHEMAS
from tests.support import timestamp_at

PORTAL, DIRECTORY = 0, 2**32
PAGES = [PORTAL, DIRECTORY, 2**63 - 1, -(2**63), -7, *range(1, 100)]
WEIGHTS = [1.0, 1.0, 1.0, 2.5, 0.25, 0.0, -1.0, None, nan, inf, -inf]
MINUTES_PER_DAY = 24 * 60

MALFORMED_EDGE_LINES = [
    "\N{BYTE ORDER MARK}1\t2",
    *[
        "",
        " \t ",
        "# note",
        "  #1\t2",
        "1",
        "1\t",
        "\t1\t2",
        "1\t\t2",
        "1 2\t3",
        "1\t2 x",
        "1\t2x",
        "a\tb",
    ],
    *[
        " 1 \t 2 ",
        "+7\t007",
        "-3\t-0",
        "+-1\t2",
        "1.0\t2",
        "1e3\t2",
        "0x1f\t2",
        "1\t2\tx\ty",
        "0" * 40 + "5\t6",
    ],
    *[
        "9223372036854775807\t-9223372036854775808",
        "9223372036854775808\t1",
        "2147483648\t-2147483648",
    ],
    *[
        "1\N{NO-BREAK SPACE}2",
        "1\t2\N{NEXT LINE}",
        "1\t2\t\N{LINE SEPARATOR}",
        "\f1\t2",
        "1\t2\0",
        "1\v2",
    ],
    "\N{ARABIC-INDIC DIGIT ONE}\t2",
]
LABELS = [
    "a",
    "A",
    " a",
    "a ",
    " ",
    "7",
    "007",
    "null",
    "é",
    "é",
    '"x,(y)"',
    "#",
    "\U0001f517",
    "z" * 5000,
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)

    def random_page_id():
        return rng.choice([*PAGES, *PAGES, None, 10_000])

    links = [
        (src, dst, rng.choice(WEIGHTS), _random_timestamp(rng, 0, 20 * MINUTES_PER_DAY))
        for src, dst in _pairs(rng)
    ]
    vector_entries = [
        (
            name,
            random_page_id(),
            rng.choice(
                [*WEIGHTS, -0.0, *[rng.randrange(-16, 64) / 8 for _ in range(9)]]
            ),
        )
        for name in [
            "score_old",
            "score_new",
            "visits",
            "boost",
            "correction",
            "",
            "007",
            "Über/Vektor=1",
        ]
        for _ in range(150)
    ]
    valid_lines = [
        f"{rng.randrange(30)}\t{rng.choice([0, rng.randrange(40)])}" for _ in range(120)
    ]
    label_lines = [
        f"{rng.choice(LABELS[:-2])}\t{rng.choice(['a', rng.choice(LABELS)])}"
        for _ in range(80)
    ]
    label_lines += ["", "lonely", "\tb", "b\t", "b\t\tc", "b\tc\textra"]
    nodes = [
        (id, rng.choice([None, f"https://example.org/{id}"]), _random_host(rng))
        for id in [*PAGES[:90], 7000, 7001]
    ]
    return {
        "web_links": links
        + links[:10]
        + [
            (None, 1, 1.0, timestamp_at(0)),
            (9000, None, 1.0, None),
            (None, None, None, None),
        ],
        "web_nodes": nodes + nodes[:20],
        "edge_lines": _assign_lines_to_files(MALFORMED_EDGE_LINES + valid_lines),
        "label_lines": _assign_lines_to_files(label_lines),
        "link_changes": _random_changes(rng, links),
        "vector_entries": vector_entries
        + [
            ("blank", 1, 0.0),
            ("cancels", 1, 2.0),
            ("cancels", 2, -2.0),
            ("void", 1, nan),
        ],
        "matrix_entries": [
            (
                rng.choice([1, random_page_id()]),
                rng.choice([None, *range(9)]),
                rng.choice(WEIGHTS),
            )
            for _ in range(300)
        ],
        "walker_counts": [
            (random_page_id(), rng.choice([None, -4, 0, 30])) for _ in range(60)
        ]
        + [(DIRECTORY, 5000)] * 2,
        "page_reviews": [
            (
                review_id,
                rng.choice(PAGES),
                rng.choice([None, True, False]),
                rng.choice([None, "arts", "Arts", "x"]),
            )
            for review_id in range(90)
        ],
        "topic_pages": [
            (
                rng.choice([None, "arts", "Arts", "it's"]),
                random_page_id(),
                rng.choice(WEIGHTS),
            )
            for _ in range(30)
        ]
        + [("arts", 1, 1.0), ("arts", 1, 1.0), ("nowhere", 10_000, 1.0)],
        "archive_links": [link[:2] for link in links]
        + [(702, 700), (700, 701), (701, 702), (None, 700), (701, None)],
        "orders": [(order_id, random_page_id()) for order_id in range(50)],
        "lineitem": [
            (rng.choice([0, rng.randrange(60)]), random_page_id()) for _ in range(200)
        ],
    }


def _pairs(rng) -> list[tuple]:
    """Generate edges with in- and out-degree skew, a heavily duplicated edge, chains, cycles and disconnected components."""
    edges = [(rng.choice(PAGES[:80]), rng.choice(PAGES)) for _ in range(150)]
    edges += (
        [(page, PORTAL) for page in PAGES[:80]]
        + [(DIRECTORY, page) for page in PAGES]
        + [(3, 4)] * 120
    )
    edges += [(5, 200), *[(page, page + 1) for page in range(200, 212)]]
    edges += [(6, 300), *[(300 + step, 300 + (step + 1) % 9) for step in range(9)]]
    return edges + [
        (400, 400),
        (400, 400),
        (500, 501),
        (501, 500),
        (501, 502),
        (502, 503),
        (503, 502),
        (600, 601),
    ]


def _random_changes(rng, links) -> list[tuple]:
    edges = [link[:2] for link in rng.sample(links, 30)] + [
        (8000, 1),
        (1, 8001),
        (None, 1),
        (1, None),
    ]
    ops = ["add", "add", "remove", "remove", "ADD", "touch", "", None]
    changes = [
        (
            *rng.choice(edges),
            rng.choice(ops),
            _random_timestamp(rng, 30 * MINUTES_PER_DAY, 3),
        )
        for _ in range(120)
    ]
    changes += [
        (
            rng.choice(PAGES),
            9,
            "add",
            timestamp_at(31 * MINUTES_PER_DAY - 45 + rng.randrange(90)),
        )
        for _ in range(60)
    ]
    changes += [(600, 601, "remove", timestamp_at(30 * MINUTES_PER_DAY))]
    change_rows = [
        (
            change_id,
            src,
            dst,
            op,
            rng.choice(WEIGHTS),
            changed_at,
            timestamp_at(
                30 * MINUTES_PER_DAY + rng.choice([0, 60, 61, 2 * MINUTES_PER_DAY])
            ),
        )
        for change_id, (src, dst, op, changed_at) in enumerate(changes)
    ]
    return change_rows + rng.sample(change_rows, 40)


def _random_timestamp(rng, start_minute: int, range_minutes: int):
    return (
        None
        if rng.random() < 0.05
        else timestamp_at(start_minute + rng.randrange(range_minutes))
    )


def _random_host(rng):
    return rng.choice(
        [
            None,
            "",
            "Big.example",
            f"site{rng.randrange(8)}.example",
            *["big.example"] * 3,
        ]
    )


def _assign_lines_to_files(lines: list[str]) -> list[tuple]:
    return [
        (line_number, f"part-{line_number // 20}", line)
        for line_number, line in enumerate(lines)
    ]


def write_archive(archive_dir, tables: dict[str, list[tuple]]) -> str:
    """Write every archive table as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)
