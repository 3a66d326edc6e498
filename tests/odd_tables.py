"""Small synthetic tables full of edge cases. All data, including corrupted text, is made up.

A third of the rows share one id, and columns are sampled from boundary values, nulls and typos.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from jobmill.schema import EXPORT_COLUMNS
from tests.support import NAN, categories_json

CATEGORY_VALUES = [
    categories_json((1, "Software")),
    categories_json((2, "Hotels"), (1, "Software")),
    categories_json((3, "Cafés & Kitchens"), (2, "Hotels"), (3, "Cafés & Kitchens")),
    categories_json((4, "Radio"), (9, "Unmapped")),
    categories_json((4, "radio"), ("2", " Hotels\u00a0\t"), (7.9, 404)),
    categories_json((1, "Software"), ("tbc", "Pending")),
    categories_json((True, "Software")),
    categories_json((None, "Software"), (2, None)),
    '[7, null, "text", [1], {"id": "x"}, {"id": 2, "category": "Hotels", "extra": true}]',
    ' [ {"category": "Soft\\u0077are", "id": 1} ] ',
    '[{"ID": 1, "category": "Software"}]',
    '[{"id": 1, "category": "Software"},]',
    '[{"id": 1, "category": "Software"}] and more',
    '[{"id": 1, "category": "Softw',
    "[{'id': 1, 'category': 'Software'}]",
    '{"id": 1, "category": "Software"}',
    "[]",
    "17",
    "",
    "\t\u3000\x1f",
    None,
]

VALUES_BY_COLUMN = {
    "categories": CATEGORY_VALUES[:5] * 6 + CATEGORY_VALUES,
    "employmenttypes": [
        *["Permanent", "Full Time", "Contract"] * 5,
        *["permanent", "", "Casual", None],
    ],
    "metadata_expirydate": [
        "2024-02-15",
        "2024-05-01",
        "2022-12-31",
        "9999-12-31",
        "",
        None,
    ],
    "metadata_ispostedonbehalf": [True, False, None],
    "metadata_newpostingdate": [
        *[
            "2023-01-31",
            "2023-12-31",
            "2024-01-01",
            "2024-01-31",
            "2024-03-02",
            "2024-04-01",
        ]
        * 3,
        *[
            "2024-02-30",
            "2024-1-5",
            "01/02/2024",
            "2024-01-01\n",
            " 2024-01-01",
            "",
            None,
        ],
    ],
    "metadata_originalpostingdate": ["2023-01-01", "NA", None],
    "metadata_repostcount": [0, 1, 2, None],
    "minimumyearsexperience": [0, 1, 2, 3, 5] * 5
    + [6, 10, 11, 30, 31, 40, 41, 88, -1, -7, None],
    "occupationid": [None],
    "positionlevels": ["Staff", "Senior staff", " ", None],
    "postedcompany_name": [
        *["Harbour & Sons Pte. Ltd."] * 4,
        "harbour  and sons pte ltd",
        "HARBOR & SONS PTE. LTD.",
        "Harbor & Sun Pte Ltd",
        "Harbor & Son Pte Ltd",
        "Straße Café™",
        "ABC",
        "ABD",
        "A.B.C.",
        "商行",
        ". .",
        " ",
        "",
        None,
    ],
    "salary_maximum": [4000.0, 6000.0, 9000.0, 0.0, -0.0, NAN, None],
    "salary_minimum": [1000.0, 3000.0, 6000.0, -1.0, NAN, None],
    "salary_type": ["Monthly"],
    "status_id": [0],
    "status_jobstatus": ["Open", "Closed", "Re-open"] * 3 + ["open", "Open ", None],
    "title": [
        *["Data Engineer", "data\u00a0 engineer!", "  R&D   Chef (C++) ", "HR Manager"]
        * 5,
        'Nurse "Night", Day\\Night\nshift\\',
        "Part-Time Cashier",
        "part\u2003 timepart time",
        "International Temp Intern, temp",
        "Packer $12.50/hr",
        "2 HR Executives",
        "Cleaner 9 Per Hour",
        "Analyst " + "very long " * 300 + "contemporary",
        "#1 🚀 助理",
        "N/A",
        "***",
        "",
        None,
    ],
    "average_salary": [
        *[3000.0 + 125.5 * step for step in range(30)],
        *[
            999.5,
            1000.0,
            2999.5,
            20000.0,
            50000.0,
            50000.5,
            400000.0,
            400000.5,
            25.0,
            0.0,
            -5.0,
        ],
        *[NAN, None],
    ],
}

CSV_EDGE_CASES = {
    "metadata_ispostedonbehalf": ["TRUE", "yes", "1"],
    "minimumyearsexperience": ["3.0", "2.5", " 4 ", "5d", "1e1", "3000000000", "null"],
    "average_salary": [
        "4,500",
        "negotiable",
        " 4500.5 ",
        "+4.5E3",
        ".5",
        "Infinity",
        "#N/A N/A",
    ],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows for each table, keyed by table name."""
    rng = random.Random(seed)
    ids = [
        *["J0"] * 40,
        *[f"J{number}" for number in range(1, 70)],
        "j1",
        "",
        None,
        None,
        None,
    ]

    def make_postings(count: int) -> list[dict]:
        rows = [
            {"metadata_jobpostid": rng.choice(ids)}
            | {name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    links = {
        (rng.choice([*ids, "orphan"]), rng.choice([1, 2, 3, 4, 5, 99]))
        for _ in range(150)
    }
    return {
        "postings_raw": make_postings(900),
        "posting_csv": _make_archive(
            rng, {"a.csv": make_postings(150), "b +1%.csv": make_postings(30)}
        ),
        "posting_denylist": [
            ("J3", None),
            ("J3", "twice"),
            ("j4", "wrong case"),
            ("J5", None),
        ],
        "posting_feed": _make_feed(
            rng, [row for row in make_postings(300) if row["title"] != "***"]
        ),
        "jobs": make_postings(500),
        "job_categories": [
            *[(*link, rng.choice([0, 1, 3])) for link in sorted(links, key=repr)],
            ("orphan", 6, 0),
        ],
        "categories": [
            (1, "Software", "Digital"),
            (2, "Hotels", "Leisure"),
            (3, "Cafés & Kitchens", "Leisure"),
            (4, "Radio", "Digital"),
            (4, "radio", "Leisure"),
            (5, "Unclassified", None),
            (6, "Salvage", "Offshore"),
            (8, "Airships", "Aerial"),
        ],
        "industry_map": [
            ("Software", "Technology"),
            ("Radio", "Technology"),
            ("Hotels", "Guests"),
            ("Cafés & Kitchens", "Food"),
            ("Unclassified", "Other / Miscellaneous"),
        ],
    }


def _make_feed(rng: random.Random, postings: list[dict]) -> list[dict]:
    versions = []
    for change_id, row in enumerate(postings):
        changed_at = datetime(2024, 7, 1) + timedelta(minutes=rng.randrange(200) * 20)
        received_at = changed_at + timedelta(hours=rng.choice([0, 1, 24, 25, 200]))
        job_id = row["metadata_jobpostid"]
        is_new = job_id is not None and job_id.startswith(("J4", "J6"))
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "received_at": received_at,
        }
        versions.append(
            row | metadata | {"metadata_jobpostid": f"N{job_id}" if is_new else job_id}
        )
    return versions + rng.sample(versions, 40)


def _make_archive(
    rng: random.Random, postings_by_file: dict[str, list[dict]]
) -> list[tuple]:
    records = []
    for file_index, (file_name, postings) in enumerate(postings_by_file.items()):
        header = "\ufeff" * (file_index == 0) + ",".join(
            column.title() for column in EXPORT_COLUMNS
        )
        csv_records = [header, "", "," * 18, "," * 19]
        for row in postings:
            overrides = {
                column: rng.choice(values)
                for column, values in CSV_EDGE_CASES.items()
                if rng.random() < 0.1
            }
            fields = [(row | overrides)[column] for column in EXPORT_COLUMNS]
            csv_records.append(
                _to_csv_record(
                    rng.choice([fields] * 18 + [fields[:6], [*fields, "a,b"]])
                )
            )
        records += [
            (file_name, record_no, text) for record_no, text in enumerate(csv_records)
        ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _to_csv_record(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(fields)
    return buffer.getvalue().removesuffix("\n")
