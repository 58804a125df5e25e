"""Small versions of the standard tables, filled with edge cases and invalid data.

All values are synthetic test data, including the malformed CSV lines and free-text notes.
"""

import math
import random
from datetime import datetime, timedelta

from leadlens.schema import CSV_SPEC, FEATURE_FIELDS
from leadlens.sources.tables import SCHEMAS, table_path
from tests.support import write_parquet_file

STRING_VALUES = [
    *["Male", "Female", "Single", "Basic", "Salaried"] * 3,
    *[
        None,
        "",
        " ",
        "NA",
        " NA ",
        "null",
        "Fe Male",
        "\tFe Male\u00a0",
        "fe male",
        "FeMale",
        "Unmarried\u3000",
    ],
    *[
        "\u200bMale",
        "Étudiant",
        "E\u0301tudiant",
        "～",
        "\U0001f3d6",
        "it's ${x} 100%",
        "back\\slash\\",
    ],
    *['say "hi", twice', "two\nlines", "cr\r\nlf\r", "#hash"],
]
INT_VALUES = [*range(6), *range(4), None, -1, 17, 18, 100, 101, 2**31 - 1]
DOUBLE_VALUES = [
    *[0.0, 1.0, 3.0, 4.5] * 2,
    None,
    math.nan,
    math.inf,
    -math.inf,
    -2.5,
    120.0,
    1e12,
    1e-300,
    0.1 + 0.2,
]
NUMERIC_STRINGS = [
    "1",
    "0",
    "1.0",
    "35",
    "35.0",
    " 35 ",
    "+7",
    "3.5e1",
    ".5",
    "5.",
    "2.5",
    "-0",
    "99999999999",
]
NON_NUMERIC_STRINGS = [
    "",
    "NA",
    " NA ",
    "nan",
    "inf",
    "1e999",
    "1d",
    "0x10",
    "1_0",
    "\t3",
    "٣",
    "many",
    "21,500",
    'a"b',
]
PROBABILITIES = [
    None,
    math.nan,
    -1.0,
    1.5,
    math.inf,
    0.0,
    1.0,
    0.5,
    0.5,
    0.0625,
    0.0015,
    0.3,
    0.7,
    0.7,
]
METRIC_VALUES = [
    0.5,
    0.5,
    0.6,
    0.7,
    0.1,
    0.2,
    0.3,
    0.5,
    0.6,
    0.7,
    None,
    math.nan,
    math.inf,
]


def write_edge_case_tables(folder, seed=0):
    """Write all standard tables to `folder`."""
    rng = random.Random(seed)
    headers, lines = _make_deliveries(rng)
    tables = {
        "prospects": _make_prospects(rng),
        "csv_files": headers,
        "csv_lines": lines,
        "train_leads": _make_train_leads(rng),
        "test_leads": [
            {"lead_id": i, "prod_taken": i % 3, **_make_features(rng)}
            for i in range(60)
        ],
        "score_requests": _make_requests(rng),
        "form_posts": _make_posts(rng),
        "form_fields": _make_form_fields(rng),
        "model_runs": [
            {"run_id": run_id, "finished_at": datetime(2025, 1 + run_id % 3, 1)}
            for run_id in range(1, 8)
        ],
        "holdout_scores": _make_scores(rng),
        "search_candidates": _make_candidates(rng),
        "fold_scores": _make_fold_scores(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet_file(table_path(folder, name), SCHEMAS[name], rows)
    return folder


def _make_features(rng):
    values_by_dtype = {
        "string": STRING_VALUES,
        "int": INT_VALUES,
        "double": DOUBLE_VALUES,
    }
    return {
        field.name: rng.choice(values_by_dtype[field.dtype]) for field in FEATURE_FIELDS
    }


def _with_duplicates(rng, rows):
    """Duplicate a sample of the rows, and add skew by repeating one until it is about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _make_timestamp(rng):
    return datetime(
        2025, rng.choice([1, 3, 12]), rng.choice([1, 9, 31]), rng.choice([0, 2, 23]), 30
    )


def _make_prospects(rng):
    rows = [
        {
            "row_no": row_no,
            "customer_id": rng.choice([0, rng.randrange(120), rng.randrange(120)]),
            "prod_taken": 7 if row_no == 5 else rng.choice([0, 0, 0, 1, 1, 2, None]),
            **_make_features(rng),
            "campaign": rng.choice(["coast", " coast\t"]),
            "newsletter": rng.choice([1, None]),
        }
        for row_no in range(240)
    ]
    return _with_duplicates(rng, rows)


def _make_train_leads(rng):
    rows = []
    for i in range(500):
        row = {
            "lead_id": 2**60 + i * i - 1000,
            "prod_taken": 5 if i == 40 else rng.choice([0, 0, 0, 1, 1, 2]),
        }
        row |= _make_features(rng) | {
            "own_car": rng.choice([1, None]),
            "designation": None,
        }
        row["number_of_trips"] = rng.choice([None, math.nan])
        row["occupation"] = f"note {i}" if i % 2 else row["occupation"]
        rows.append(row)
    return rows


def _make_requests(rng):
    rows = []
    for request_id in range(300):
        received_at = _make_timestamp(rng)
        delay = rng.choice([0, 3600, 3600.000001, -50, 20 * 86400, None])
        rows.append(
            {
                "request_id": request_id,
                "customer_id": rng.choice(
                    [0, None, 999, rng.randrange(120), rng.randrange(120)]
                ),
                "submitted_at": (
                    None if delay is None else received_at - timedelta(seconds=delay)
                ),
                "received_at": received_at,
                **_make_features(rng),
            }
        )
    return _with_duplicates(rng, rows)


def _make_posts(rng):
    field_names = [field.csv_name for field in FEATURE_FIELDS] + [
        "age",
        " Age",
        "Comment",
        None,
    ]

    def make_answer():
        text = rng.choice(
            rng.choice([NUMERIC_STRINGS, NON_NUMERIC_STRINGS, STRING_VALUES])
        )
        return (
            {"field_name": rng.choice(field_names), "field_text": text}
            if rng.random() > 0.05
            else None
        )

    def make_answers(count):
        return None if count is None else [make_answer() for _ in range(count)]

    lengths = [None, 0, 1, 1, 2, 30]
    rows = [
        {
            "post_id": i,
            "received_at": _make_timestamp(rng),
            "answers": make_answers(rng.choice(lengths)),
        }
        for i in range(150)
    ]
    return _with_duplicates(rng, rows)


def _make_form_fields(rng):
    rules = {
        "age": {"min_value": 1.0, "max_value": 100.0},
        "city_tier": {
            "allowed_numbers": [0.0, 1.0, 2.0, 3.0, 4.0, 18.0, None],
            "max_value": 4.0,
        },
        "duration_of_pitch": {"min_value": 0.0},
        "gender": {"allowed_texts": STRING_VALUES[:-6]},
        "occupation": {"min_value": 5.0, "allowed_numbers": []},
    }
    return [
        {"column_name": name, "field_name": csv_name, **rules.get(name, {})}
        | {
            "default_text": (
                "Male" if dtype == "string" else rng.choice(["3", "3.0", "2.5", "none"])
            )
        }
        for name, dtype, csv_name in FEATURE_FIELDS
        if name not in ("passport", "marital_status")
    ] + [{"column_name": "comment", "field_name": "Comment", "default_text": ""}]


def _make_csv_line(rng, fields):
    def format_field(field):
        needs_quotes = "," in field or '"' in field or rng.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(map(format_field, fields))


def _make_deliveries(rng):
    required = list(CSV_SPEC.required)
    text_values = [
        text for text in STRING_VALUES if text is not None and "\n" not in text
    ] + ["lone\rreturn"]
    values_by_column = {
        "ProdTaken": ["1", "0", "0", "1.0", "", "NA", "2"],
        "Age": ["35", "35.0", "NA", ""],
        "Gender": ["Female", " Fe Male", "FeMale"],
        "Active": ["true", "FALSE"],
        "Fax": ["", " "],
    }
    columns_by_file = {
        1: ["", *required, "Active", "a,b"],
        2: [f"\u3000{name} " for name in reversed(required)],
        3: required,
        4: ["ProdTaken", "Gender", "Age", "Fax", "", "customerid", "Active"],
        5: ["Age", "prodtaken"],
        6: [*required, " Age"],
        7: [""],
        8: ["ProdTaken"],
    }
    headers = {
        file_id: _make_csv_line(rng, fields)
        for file_id, fields in columns_by_file.items()
    } | {9: 'Age,"Gender'}
    lines = []
    for file_id in [1] * 150 + [2, 4] * 40 + [5, 6, 7, 8, 9, 99] * 8:
        defaults = (
            NUMERIC_STRINGS * 9 + NON_NUMERIC_STRINGS + text_values
            if file_id == 1
            else ["7", " 7"]
        )
        line = _make_csv_line(
            rng,
            [
                rng.choice(values_by_column.get(name.strip(), defaults))
                for name in columns_by_file.get(file_id, "ab")
            ],
        )
        malformed = [
            line[: len(line) // 2],
            line + ",x",
            line + '"',
            '"a"b,' + line,
            "",
            " \t",
            headers.get(file_id, ""),
        ]
        lines.append(
            {
                "line_id": len(lines),
                "file_id": file_id,
                "line_text": rng.choice([line] * 20 + malformed),
            }
        )
    return [
        {"file_id": i, "file_name": "same.csv", "header_text": text}
        for i, text in headers.items()
    ], lines


def _make_scores(rng):
    def sample_probability(run_id):
        choices = {2: [0.25], 3: [0.5 + rng.random() * 1e-12], 6: [None, math.nan]}
        return rng.choice(
            choices.get(run_id, [rng.random(), rng.choice(PROBABILITIES)])
        )

    return [
        {
            "score_id": i,
            "run_id": run_id,
            "customer_id": rng.choice(
                [0, None, 999, rng.randrange(40), rng.randrange(40)]
            ),
            "prod_taken": {4: 0, 5: 1}.get(
                run_id, rng.choice([0, 0, 0, 1, 1, 2, None])
            ),
            "probability": sample_probability(run_id),
        }
        for i, run_id in enumerate(
            [1] * 300 + [2, 3] * 80 + [4] * 20 + [5] * 4 + [6] * 3 + [42] * 9
        )
    ]


def _make_candidates(rng):
    return [
        {
            "candidate_id": i,
            "search_id": rng.choice([1, rng.randrange(30)]),
            "n_estimators": rng.choice([100, 200]),
            "max_depth": rng.choice([None, 8, -1]),
            "min_samples_split": 2,
            "min_samples_leaf": rng.choice([1, 4]),
            "max_features": rng.choice(["sqrt", "log2", " sqrt", "unlimited"]),
        }
        for i in range(120)
    ]


def _make_fold_scores(rng):
    metrics = ("train_f1", "valid_f1", "fit_seconds", "score_seconds")
    return [
        {
            "fit_id": i,
            "candidate_id": rng.randrange(5, 130),
            "fold_no": rng.choice([0, 1, 2, 0, 1, 2, 3]),
        }
        | {name: rng.choice(METRIC_VALUES) for name in metrics}
        for i in range(1200)
    ]
