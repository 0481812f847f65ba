"""Small source sites for tests. All data, including the malformed values, is synthetic."""

import random
from decimal import Decimal

from rehome.schema import Table
from rehome.sources.tables import (
    ALIASES,
    CLASS_VALUES,
    FIELDS,
    HIERARCHY,
    MAJOR_CODES,
    MAJOR_VALUES,
    NODES,
    REVISIONS,
    SEARCH_INDEX,
    EXISTING_TERMS,
    TERM_DATA,
    TERM_NODES,
)

# A three-node site, small enough to compute every expected target row by hand.
THREE_NODE_SITE = {
    NODES: [
        (1, 11, 7, "scholarship", "Alpha", 1, 0, 86400),
        (2, 21, 8, "scholarship", "Beta", 0, 86400, 86400),
        (3, 31, 7, "page", "About", 1, 0, 0),
    ],
    REVISIONS: [
        (10, "old", "t0", 1, 7, 0),
        (11, "<p>A</p><p>&nbsp;</p>", "t1", 1, 7, 86400),
        (21, '<p class="italic">&nbsp;</p>B', "t2", 2, 8, 86400),
        (31, "x", "t3", 3, 7, 0),
    ],
    ALIASES: [("node/1", "scholarship/alpha"), ("node/2", "2017/09/29/beta")],
    TERM_DATA: [
        (10, "Law (Main)", "L"),
        (20, "Arts, Media & Design", "A"),
        (30, "Unused", "U"),
    ],
    HIERARCHY: [(10, 0), (20, 10), (30, 0)],
    TERM_NODES: [(1, 10), (2, 10), (2, 20)],
    SEARCH_INDEX: [(1, "graduate", "field_15"), (1, "alpha", "node")],
    CLASS_VALUES: [(1, 10, "2"), (1, 11, "6"), (2, 21, "1")],
    MAJOR_VALUES: [(1, 11, "1"), (2, 20, "2"), (2, 21, None)],
    FIELDS: [
        (1, 10, "0", "0", Decimal("2.00"), None, None, None),
        (1, 11, "1", None, Decimal("3.50"), "2018-03-01T00:00:00", "500", None),
        (2, 21, None, "1", None, None, None, "2018-06-01T00:00:00"),
    ],
    MAJOR_CODES: [(1, "Major 1"), (2, "Major 2")],
    EXISTING_TERMS: [
        (10, "Old law", "old-law", 2, 1, "category"),
        (40, "GRADUATE ", "grad", 0, 2, "post_tag"),
    ],
}

NAMES = [
    *[None, "", "  ", "a", "b", "ab", "ba", "aab", "😀", "a😀"],
    *[
        "Law",
        "law ",
        "LAW",
        " Law",
        "Laws",
        "Lawn",
        "Läw",
        "law-2",
        "Law (Main)",
        "Law (Annex)",
    ],
    *[
        "Graduate",
        "undergraduate",
        "College Junior",
        "Nursing",
        "R&D, Law",
        "x (y",
        "a) b (c",
        "a (b) c (d) e",
    ],
    *[
        "Éé (x)abc",
        "(x) y (x)",
        "line\n(one\ntwo)",
        "学部 (Ж) tail",
        "é" * 25,
        "z" * 49,
        "z" * 50,
        "long " * 60,
    ],
]
CODES = [
    None,
    "",
    " ",
    "1",
    "1",
    "1",
    "2",
    "3",
    "4",
    "6",
    "11",
    "01",
    "1.0",
    " 2 ",
    "1x",
    "1.5",
    "1,2",
    "1e0",
]
CODES += [
    "7",
    "0",
    "-1",
    "\t1",
    "1\n",
    "١",
    "9" * 25,
    "NURSING",
    "nursing ",
    "Others",
    "1 1",
]
MAJORS = [
    (1, "Nursing"),
    (2, "Nursing"),
    (3, "Arts, R&D (Joint) "),
    (4, "Others"),
    (5, "Unused"),
    (11, "École 1"),
]
PATHS = [
    None,
    "",
    "a",
    "A",
    "x/a",
    "y/a",
    "z/a",
    "x/a-2",
    "a-3",
    "a-5",
    "a-02",
    "x/a-2-2",
    "a/",
    "/",
    "3",
    "node/2",
]
PATHS += [
    "2015/03/09/a",
    "2015/03/09/x/b",
    "😀😀😀😀😀😀😀😀😀😀/c",
    "$1\\",
    'href="',
    "loop",
    "pool",
]
DATES = [
    None,
    "",
    "TBA",
    "2017-01-01T00:00:00",
    "2017-10-31",
    "2017-11-01T23:59:59",
    "2016-12-31 x",
    "2018-02-28",
]
DATES += [
    "2018-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2017-1-1",
    " 2017-05-05",
    "é" * 12,
]
AMOUNTS = [
    None,
    "",
    "500",
    "500",
    "$1,500",
    " 7 5.5",
    "0.055",
    "5.",
    "-5",
    "50-900",
    "Varies",
]
AMOUNTS += ["9" * 10, "9" * 11, "5\n"]
TIMES = [
    None,
    0,
    -1,
    1_400_000_000,
    1_400_000_001,
    1_451_606_399,
    1_451_606_400,
    1_478_413_800,
    1_489_303_800,
]
TIMES += [253_402_300_799, 253_402_300_800, -62_135_596_801, 2**63 - 1, -(2**63)]
TEXTS = [
    "<p>&nbsp;</p>",
    '<p class="italic">&nbsp;</p>',
    "<p>",
    "&nbsp;</p>",
    "<P>&nbsp;</P>",
    "é😀",
    "\r\n",
    "\t",
    " ",
]
TEXTS += [
    "\\",
    "\\N",
    "n",
    "NULL",
    '"',
    'href="/node/007"',
    'href="/node/2#x"',
    f'href="/node/{"1" * 19}"',
]
WORDS = [
    None,
    "",
    "graduate",
    "GRADUATE ",
    " graduate",
    "graduaté",
    "undergraduate",
    "law",
    "LAW  ",
    "läw",
    "nursing",
]


def generate_edge_case_site(seed: int = 1) -> dict[Table, list[tuple]]:
    """Generate a site from the edge cases above, using few ids to force collisions, duplicates and orphaned rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_nid() -> int:
        return 7 if rng.random() < 0.3 else rng.randint(1, 70)

    def random_tid() -> int:
        return 1 if rng.random() < 0.3 else rng.randint(1, 75)

    def random_html() -> str | None:
        fragments = [
            choice([choice(TEXTS), f'href="/node/{random_nid()}"'])
            for _ in range(rng.randint(0, 7))
        ]
        return None if rng.random() < 0.1 else "".join(fragments)

    revision_keys = [(random_nid(), vid) for vid in rng.sample(range(1, 900), 320)]
    current_vids = dict(revision_keys)
    flags = [None, "", "0", "1", "1", "yes"]
    grades = [None, *map(Decimal, ["0.00", "3.00", "3.01", "4.00", "9.99"])]
    node_types = ["scholarship"] * 12 + ["page", "story", "Scholarship", None]
    titles = [None, "", " Award ", "😀" * 256]
    return {
        NODES: [
            (
                nid,
                choice([current_vids.get(nid)] * 12 + [None, 999, revision_keys[0][1]]),
                choice([None, 0, 1, 2]),
                choice(node_types),
            )
            + (
                choice(titles),
                choice([1, 1, 1, 1, 0, 2, None]),
                choice(TIMES),
                choice(TIMES),
            )
            for nid in range(1, 66)
            if nid != 7
        ]
        + [(7, current_vids[7], 1, "scholarship", "Bulletin", 1, 0, 0)],
        REVISIONS: [
            (
                vid,
                random_html(),
                random_html(),
                nid,
                choice([None, 0, 1, 2]),
                choice(TIMES),
            )
            for nid, vid in revision_keys
        ],
        ALIASES: [
            (
                choice([f"node/{random_nid()}"] * 8 + ["node/05", choice(PATHS)]),
                choice(PATHS),
            )
            for _ in range(110)
        ]
        + [
            ("ring-a", "ring-b"),
            ("ring-b", "ring-a"),
            ("ring-a", "tail"),
            ("node/3", "step-0"),
        ]
        + [(f"step-{step}", f"step-{step + 1}") for step in range(9)],
        TERM_DATA: [
            (tid, NAMES[tid % len(NAMES)], choice([None, "", "About é"]))
            for tid in range(1, 71)
        ],
        HIERARCHY: sorted(
            {
                (rng.randint(1, 75), choice([0, random_tid(), random_tid()]))
                for _ in range(110)
            }
            | {(5, 5)}
        ),
        TERM_NODES: [(random_nid(), random_tid()) for _ in range(260)]
        + [(81, 1), (82, 99)],
        SEARCH_INDEX: [
            (
                random_nid(),
                choice(WORDS),
                choice(["field_15"] * 4 + ["node", "FIELD_15", None]),
            )
            for _ in range(400)
        ],
        CLASS_VALUES: [(*choice(revision_keys), choice(CODES)) for _ in range(900)],
        MAJOR_VALUES: [(*choice(revision_keys), choice(CODES)) for _ in range(1200)],
        FIELDS: [
            (
                nid,
                vid,
                choice(flags),
                choice(flags),
                choice(grades),
                choice(DATES),
                choice(AMOUNTS),
                choice(DATES),
            )
            for nid, vid in [*rng.sample(revision_keys, 260), (80, 1000)]
        ],
        MAJOR_CODES: MAJORS,
        EXISTING_TERMS: [
            (
                term_id,
                choice(NAMES[1:22]),
                "slug",
                choice([0, 2]),
                row_id,
                choice(["category", "post_tag", "Post_Tag"]),
            )
            for term_id, row_id in zip(
                range(1, 50), [1, *rng.sample(range(2, 60), 48)], strict=True
            )
        ],
    }
