"""Small tables full of awkward rows. All people and values are made up for the tests."""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from cohortsmith.defaults import CONDITION_COLUMNS, NUMERIC_COLUMNS, PATIENT_COLUMNS
from cohortsmith.sources.tables import SCHEMAS
from tests.support import make_arrow_table

START_TIME = datetime(2025, 3, 1)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "None",
    "Unknown",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nchronic lines",
    "carriage\r\nreturn",
    "lone\rreturn",
    "#hash",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\U0001f600",
    "Chronic ache",
    "ÖDRENosis",
    "Sugar type 2",
    "${env:HOME}",
    "long note " * 200,
    None,
]

# Deliberately malformed CSV exports containing fictional data.
EDGE_CASE_EXPORTS = [
    None,
    "",
    "\n\r\n\n",
    "\N{BOM}",
    "AGE,GENDER",
    "\N{BOM}\r\nId, gender ,age\r\n1,F,30\r\n\r\n2,M, +4.5e1 \r\n3,NA,90+",
    "AGE,Gender ,GENDER\n1,F,M\n",
    "CONDITION_2,CONDITION_1,CONDITION_NOTE,REASONCODE\nsecond,first,note,code\n",
    "AGE,ReasonCode,ZIPCODE,DESCRIPTION\n7,007,01234,text\n8\n9,1,2,3,4\n9,1,2,3,\n",
    ",".join(f"CONDITION_{n}" for n in range(9, 2, -1)) + "\n" + ",".join("abcdefg"),
    '"Address, full","RACE",DECEASED,Flag\n"1 ""Old"" Way,\r\n\r\nUnit 4","a\nb",TRUE,true\n'
    'back\\,"NA",false,\n"","""",False,false\n',
    "HEALTHCARE_EXPENSES,HEALTHCARE_COVERAGE,AGE\n$880.00,1.25e4,1e999\n.5,5.,1d\ninf,0x10,-0\n",
    'MARITAL\n \n""\nS\nS\n na\nlone\rreturn\n',
    ",AGE,\n1,2,3\n",
    "\tethnicity\N{NBSP},AGE\n" + "x" * 50_000 + ',1\n"' + 'y"",' * 20_000 + '",2\n',
]


def generate_random_texts(
    count, alphabet="\",\n\r\\ #'\ta\N{BOM}\N{NEL}\N{LINE SEPARATOR}\x1a"
):
    """Generate short random strings of characters that CSV readers and writers often mishandle."""
    rng = random.Random(count)
    return ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(count)]


def write(output_dir, **overrides):
    """Write all tables as Parquet, applying per-table row overrides, and return the directory path."""
    for name, rows in (build() | overrides).items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build():
    rng = random.Random(7)
    patients = _generate_patients(rng)
    return {
        "patients": patients,
        "synthetic_patients": _generate_synthetic_rows(rng, patients),
        "synthesis_runs": _runs(),
        "training_losses": _generate_loss_logs(rng),
        "patient_scores": _scores(rng, patients),
        "patient_files": [
            (i, f"site-{i % 5}", START_TIME + timedelta(days=i * 3 % 4), text)
            for i, text in enumerate(EDGE_CASE_EXPORTS)
        ],
    }


def _generate_person(rng):
    expenses = round(rng.lognormvariate(9, 1), 2)
    edge_case_amounts = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        -250.75,
        5000 + rng.random() * 1e-7,
    ]
    return {
        "age": rng.choice([None, -1, 125, *range(20, 90, 4)]),
        "gender": rng.choice(["F"] * 9 + ["M"] * 8 + ["f", "", None]),
        "race": rng.choice(
            ["a"] * 8 + ["b"] * 4 + ["c", "c", "A", " a", "", "é", None]
        ),
        "ethnicity": rng.choice(["x", "x", "y", None]),
        "marital": rng.choice(["M", "M", "S", None]),
        "healthcare_expenses": rng.choice([expenses] * 12 + edge_case_amounts),
        "healthcare_coverage": rng.choice(
            [round(expenses * rng.random(), 3)] * 4 + [0.0, None]
        ),
    } | {name: rng.choice([""] * 12 + EDGE_CASE_TEXTS) for name in CONDITION_COLUMNS}


def _add_jitter(rng, person, scale):
    amount_columns = [name for name in NUMERIC_COLUMNS[1:] if person[name] is not None]
    return person | {
        name: person[name] * (1 + rng.uniform(-scale, scale)) for name in amount_columns
    }


def _generate_patients(rng):
    """Generate patients, about a third of whom are near-duplicates of a single record."""
    template = _generate_person(rng) | {
        "age": 50,
        "healthcare_expenses": 9e3,
        "healthcare_coverage": 4e3,
    }
    people = [_generate_person(rng) for _ in range(120)] + [
        _add_jitter(rng, template, 0.012) for _ in range(60)
    ]
    people += people[:4] + [dict.fromkeys(PATIENT_COLUMNS)] * 2
    return [person | {"patient_id": 3 * i - 7} for i, person in enumerate(people)]


def _generate_synthetic_rows(rng, patients):
    def sample_with_jitter(scale):
        return _add_jitter(rng, rng.choice(patients), scale)

    runs = [
        ("ctgan", [_generate_person(rng) for _ in range(150)]),
        (
            "ctgan",
            [
                _generate_person(rng) | {"race": "new", "age": rng.uniform(-9, 300)}
                for _ in range(12)
            ],
        ),
        (
            "ctgan",
            [_generate_person(rng) | {"gender": "M", "age": nan} for _ in range(3)],
        ),
        ("tvae", [sample_with_jitter(0) for _ in range(40)] + patients[-2:]),
        ("tvae", [sample_with_jitter(0.02) for _ in range(120)]),
        ("tvae", [sample_with_jitter(0.002) for _ in range(30)] + [patients[130]] * 30),
        (
            "one/row = 007",
            [_generate_person(rng) | {"age": 70, "healthcare_expenses": 0.1}] * 7,
        ),
        ("", [dict.fromkeys(PATIENT_COLUMNS)] * 3),
    ]
    rows = [
        row | {"run_id": run_id, "model": model}
        for run_id, (model, run_rows) in enumerate(runs)
        for row in run_rows
    ]
    rng.shuffle(rows)
    return [
        row
        | {
            "row_id": row_id,
            "sampled_at": START_TIME + timedelta(hours=rng.randrange(72)),
        }
        for row_id, row in enumerate(rows)
    ]


def _runs():
    run_specs = [
        (0, "ctgan", 1, 0.5),
        (1, "ctgan", 1, None),
        (2, "ctgan", 0, 0.0),
        (3, "tvae", 5, nan),
        (4, "other name/é", 2, 10.0),
        (6, "tvae", 3, inf),
        (7, "", 3, -1.0),
        (99, "tvae", 9, 1.0),
    ]
    return [
        (run_id, model, START_TIME + timedelta(day), 9, eps, False)
        for run_id, model, day, eps in run_specs
    ]


def _generate_loss_logs(rng):
    rows = []
    for run_id, n_epochs in enumerate([1, 9, 10, 11, 37, 120]):
        for epoch in rng.sample(range(1, 2 * n_epochs + 1), n_epochs):
            for restart in range(rng.choice([1, 1, 1, 2])):
                loss = rng.choice([rng.gauss(0, 1)] * 25 + [None, nan, -inf, 1e30])
                row = (
                    run_id,
                    epoch,
                    START_TIME + timedelta(restart, epoch),
                    loss,
                    None,
                )
                rows += [row] * rng.choice([1, 1, 2])
    rows.append((9, 1, START_TIME, nan, None))
    rng.shuffle(rows)
    return rows


def _scores(rng, patients):
    patient_ids = [patient["patient_id"] for patient in patients]
    scores = [
        (
            score_id,
            rng.choice(
                [
                    patient_ids[5],
                    rng.choice(patient_ids),
                    rng.choice([*patient_ids, 10**9]),
                ]
            ),
            rng.choice(["real", "real", "ctgan", "tvae", "Real"]),
            START_TIME + timedelta(hours=rng.randrange(72)),
            rng.choice([rng.random()] * 12 + [0.5, None, nan, inf]),
            rng.choice([0, 1] * 8 + [None, -1]),
        )
        for score_id in range(300)
    ]
    return rng.sample(scores + scores[:60], 360)
