"""Small edge-case test tables. All records and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyfit.plans import census

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    "a",
    " A",
    "it's \\ ${x}",
    "é",
    "é",
    "～",
    "\U0001f600",
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, -0.0, -1.0, 1e-7]
MARITAL_STATUSES = [
    *(" Divorced", "Divorced", "  Divorced", " Divorced ", " divorced", " Separated"),
    *(" Never-married", "\tNever-married", " Separated", " WIDOWER", " Married-widow"),
]
HEADER = ",".join(census.FIELDS)
SAMPLE_CSV_LINE = "39, Company, 775, School, 13, Divorced, Clerk, Kin, Group-A, Male, 21, 0, 40, Here, >50K"
MONDAY = datetime(2024, 3, 4, tzinfo=timezone.utc)


def make_census_record(rng: random.Random, edge_case_rate: float = 0.04) -> dict:
    """Generate a 15-field census record in which income correlates with education.

    Each field is replaced by a null or edge-case value with probability ``edge_case_rate``.
    """
    record = {name: float(rng.randrange(12)) for name in census.FEATURES.numeric}
    record |= {
        name: rng.choice([" a", " b", " c"]) for name in census.FEATURES.categorical
    }
    record |= {
        "occupation": rng.choice(EDGE_CASE_STRINGS),
        "marital_status": rng.choice(MARITAL_STATUSES),
    }
    record["race"] = " only"
    record["income"] = (
        " >50K" if rng.random() < record["education_num"] / 16 else " <=50K"
    )
    for name, data_type in census.FIELDS.items():
        if rng.random() < edge_case_rate:
            record[name] = (
                rng.choice(EDGE_CASE_NUMBERS) if data_type == "double" else None
            )
    if rng.random() < edge_case_rate:
        record["income"] = rng.choice([" >50K.", ">50K", " >50k"])
    return record


def rows() -> dict[str, list]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(1)
    return {
        "census_records": [
            {"row_id": 7 * i - 50, **make_census_record(rng)} for i in range(300)
        ],
        "census_lines": _make_csv_lines(rng),
        "census_arrivals": _make_arrivals(rng),
        "prediction_log": _make_prediction_log(rng),
        **_make_model_tables(),
        "lineitem": [
            (
                i // 3,
                rng.choice([1, 2, None]),
                rng.choice([None, 5, 5, 5, -1, rng.randrange(200)]),
                rng.choice([0.0, 0.05, *EDGE_CASE_NUMBERS]),
                rng.choice(["R", "r", "R ", None]),
                rng.choice(["O", "F", None]),
            )
            for i in range(600)
        ],
        "orders": [
            (
                i,
                rng.choice(["F", "F", "O", "f", None]),
                rng.choice([rng.uniform(1, 1e5)] * 12 + EDGE_CASE_NUMBERS),
                rng.choice(["1-URGENT", "2-HIGH", "", None]),
            )
            for i in range(200)
        ],
    }


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    edge_case_lines = [
        "",
        " \t ",
        HEADER,
        "41",
        "," * 14,
        "," * 30_000,
        SAMPLE_CSV_LINE + ",",
        SAMPLE_CSV_LINE + ", extra, " + "x" * 20_000,
        SAMPLE_CSV_LINE.replace(",", ";"),
        SAMPLE_CSV_LINE.replace("39", ""),
        SAMPLE_CSV_LINE.replace("39", "#39"),
        SAMPLE_CSV_LINE.replace("39", '" 39"'),
        SAMPLE_CSV_LINE.replace(" 775", "\t+7.5e2 "),
        SAMPLE_CSV_LINE.replace(" 775", " .5").replace(" 21", " 5."),
        SAMPLE_CSV_LINE.replace(" 775", " ").replace(" 40", " 40 hrs"),
        SAMPLE_CSV_LINE.replace(" 775", '"1,000"'),
        SAMPLE_CSV_LINE.replace(" 13", '""').replace(" Kin", '""'),
        SAMPLE_CSV_LINE.replace(" Clerk", '" Clerk, senior "'),
        SAMPLE_CSV_LINE.replace(" Clerk", '" back\\"').replace(" Kin", " \\N"),
        SAMPLE_CSV_LINE.replace(" Clerk", "  ").replace(" Here", "\tØrven "),
        SAMPLE_CSV_LINE.replace(" >50K", '" >50K, or so"'),
        SAMPLE_CSV_LINE.replace(" 21", " n/a").rpartition(",")[0],
    ]
    files = {
        -3: [HEADER, *edge_case_lines, SAMPLE_CSV_LINE, SAMPLE_CSV_LINE],
        2: ["", "\t", "not a header", SAMPLE_CSV_LINE, *reversed(edge_case_lines)],
        10: [HEADER],
        11: ["", "  "],
        12: [SAMPLE_CSV_LINE, SAMPLE_CSV_LINE.replace("Divorced", "Never-married")],
    }
    lines = [
        (f, 5 * i - 7, text)
        for f, texts in files.items()
        for i, text in enumerate(texts)
    ]
    return rng.sample(lines, len(lines))


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, usually at a day or week boundary."""
    day = MONDAY + timedelta(days=rng.choice([0, 1, 7, -20_000]))
    return day + timedelta(microseconds=rng.choice([-1, 0, 13 * 3600 * 10**6]))


def _make_arrivals(rng: random.Random) -> list[dict]:
    records = [
        {
            "record_id": i,
            "surveyed_at": _random_timestamp(rng) if i % 11 else None,
            "received_at": _random_timestamp(rng),
            **make_census_record(rng),
            **({"workclass": " unseen"} if i % 9 == 0 else {}),
            "sex": " a",
            "age": float(i % 12),
        }
        for i in range(120)
    ]
    records_with_duplicates = records + rng.choices(records, k=40) + [records[3]] * 80
    return rng.sample(records_with_duplicates, len(records_with_duplicates))


def _make_prediction_log(rng: random.Random) -> list[tuple]:
    def make_entries(
        model: str, labels: list, scores: list, predictions: list, n: int
    ) -> list[tuple]:
        choices = labels, scores, predictions
        return [
            (
                rng.randrange(140),
                model,
                _random_timestamp(rng),
                *map(rng.choice, choices),
            )
            for _ in range(n)
        ]

    classes = [0.0, 1.0]
    random_scores = [rng.uniform(-2, 2) for _ in range(150)]
    entries = [
        *make_entries(
            "main",
            classes * 5 + [None, -1.0, nan],
            random_scores + EDGE_CASE_NUMBERS,
            classes + [None],
            400,
        ),
        *make_entries("Main", classes, [0.0, -0.0, 0.25, 0.5, 1e300], classes, 60),
        *make_entries("flat", classes, [0.5], [0.0], 30),
        *make_entries("eager", classes, random_scores, [1.0], 30),
        *make_entries("all positive", [1.0], random_scores, classes, 10),
        *make_entries("", [0.0], [0.1, 0.2], [0.0], 10),
        *make_entries("unlabelled", [None], random_scores, classes, 5),
    ]
    return entries + entries[:20]


def _make_model_tables() -> dict[str, list]:
    def make_stump(
        model_id: int,
        tree_no: int,
        feature: str,
        category: str | None,
        threshold: float | None,
    ):
        root = (
            model_id,
            tree_no,
            1,
            feature,
            category,
            threshold,
            0.3,
            0.5,
            0.1 * tree_no,
            9,
        )
        leaves = [
            (model_id, tree_no, k, None, None, None, k / 7, 0.5, None, 4)
            for k in (2, 3)
        ]
        return [root, *leaves]

    def make_left_deep_tree(model_id: int, depth: int) -> list[tuple]:
        nodes = [(model_id, 99, 2**depth, None, None, None, 0.9, 1.0, None, 1)]
        for level in range(depth):
            nodes.append(
                (model_id, 99, 2**level, "age", None, 9.0 - level, 0.0, 1.0, 0.2, level)
            )
            nodes.append(
                (
                    model_id,
                    99,
                    2 ** (level + 1) + 1,
                    *[None] * 3,
                    level / 9,
                    1.0,
                    None,
                    1,
                )
            )
        return nodes

    splits = [
        ("age", None, 5.0),
        ("age", " ignored", 3.0),
        ("occupation", "it's \\ ${x}", 0.5),
        ("occupation", "", 0.0),
        ("occupation", " A", 1.0),
        ("occupation", " A", -0.5),
        ("workclass", None, 0.5),
        ("income", " >50K", 0.5),
        ("age", None, None),
    ]
    return {
        "saved_models": [
            (1, "logistic", -0.5, 0.4),
            (2, "logistic", 0.0, 0.5),
            (3, "boosted", 0.0, 0.98),
            (4, "boosted", 0.0, 0.5),
            (5, "forest", 0.0, 0.35),
            (6, "forest", 0.0, 0.5),
        ],
        "model_weights": [
            (1, "age", None, 0.1),
            (1, "age", " ignored", -0.03),
            (1, "fnlwgt", None, -1e-7),
            (1, "occupation", "it's \\ ${x}", 900.0),
            (1, "occupation", "", -900.0),
            (1, "workclass", None, 5.0),
            (1, "workclass", " a", -0.7),
            (1, "income", " >50K", 5.0),
            (77, "age", None, 5.0),
        ],
        "model_nodes": [
            node
            for model_id in (3, 5)
            for tree in [
                make_left_deep_tree(model_id, 3),
                *(make_stump(model_id, i, *split) for i, split in enumerate(splits)),
            ]
            for node in tree
        ],
    }
