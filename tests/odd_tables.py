"""Small synthetic test tables with edge-case rows."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gangway.schema import (
    ATTRIBUTES,
    CSV_NAMES,
    MEASURES,
    SERVICES,
    TABLE_SCHEMAS,
    VOTE_WEIGHTS,
)

NAN = float("nan")

_IDS = [
    "",
    "_",
    "17_01",
    "17",
    "000000001701",
    " 000003_01 ",
    'a,"b"\n_1',
    "NA",
    "9" * 19,
    "7\n",
]
_PLANETS = [
    "Arda",
    "Arda",
    "Arda",
    "Brix",
    "Cole",
    "arda",
    "Arda ",
    "",
    "\uff5e",
    "\U0001f30d",
]
_CABINS = [
    "",
    "F",
    "A/1",
    "/7/P",
    "f/2/s",
    "E/3/S/x",
    "E//",
    "a.b `c`/1/P ",
    "F/1/S",
    "E/2/P",
]
_NAMES = ["Zo\u00e9 Ash", "Zoe\u0301 Ash", 'Kit "K" Oak', "Elm, Bo", "", "x" * 3000]

# Intentionally malformed CSV content.
_HEADER = ",".join(CSV_NAMES.values())
_MANIFESTS = {
    "plain.csv": [
        "",
        _HEADER,
        '0001_01,Arda,True,F/1/S,Port,12.,FALSE,.5,-1e3,+4,0,7,"Elm, ""Bo""",tRuE',
        '0001_01,NA,N/A,"NaN",NULL,null,"",,,,,,"""",',
        "",
        _HEADER,
        "0002_01,Arda,True,F/1/S,Port, 12,False,1,1,1,1,1,Padded,True",
        "0003_01,Arda,yes,F/1/S,Port,12,False,1,1,1,1,1,Word,True",
        "0004_01,Arda,True,F/1/S,Port,12d,False,Infinity,1,1,1,1,Suffix,True",
        "NA,Arda,True,F/1/S,Port,twelve,False,1,1,1,1,1,No id,True",
        '0005_01,Arda,True,F/1/S,Port,1,False,1,1,1,1,1,"Open,True',
        '0006_01,Ar"da,True',
        '0007_01,"Arda"x,True,F/1/S,Port,1,False,1,1,1,1,1,Trailing,True',
        "0008_01,Arda",
        "0009_01" + "," * 14,
        " ",
        '0010_01, na ,,,,,,,,,,,"' + 'a,""' * 5000 + '",false',
    ],
    "shuffled.csv": [
        'Age,"PassengerId",Extra,Age,,vip',
        "7,007,1,x,,true",
        "8.5,008,-2,y,,False",
    ],
    "no_id.csv": ["Age,Name", "7,Ash"],
    "bad_header.csv": ['PassengerId,"Transported', "1,True"],
    "header_only.csv": ["PassengerId,Transported"],
    "blank.csv": ["", ""],
}


def _random_passenger(rng: random.Random, missing_rate: float = 0.1) -> dict:
    """Generate a passenger record from a skewed distribution.

    About a third of records share one ID. Independently, about a third share one cabin and the
    same numeric values.
    """
    family_id = rng.randrange(40)
    in_hot_group = rng.random() < 0.35
    record = {
        "passenger_id": rng.choices(
            [
                "0000000099_01",
                f"{family_id:010d}_{rng.randrange(4):02d}",
                rng.choice(_IDS),
            ],
            weights=[7, 10, 3],
        )[0],
        "home_planet": rng.choice(_PLANETS),
        "cryo_sleep": in_hot_group,
        "cabin": (
            "G/0/P" if in_hot_group else rng.choice([*_CABINS, f"F/{family_id}/S"])
        ),
        "destination": rng.choice(["Port", "Port", "Quay", ""]),
        "age": (
            30.0
            if in_hot_group
            else rng.choice([-1, 0, 5, 12, 12.5, 17, 17.5, 18, 64, 65, 999])
        ),
        "vip": rng.random() < 0.2,
        **{
            name: 0.0 if in_hot_group else rng.choice([-0.0, -7, 1, 2, 40, 9000])
            for name in SERVICES
        },
        "full_name": rng.choice([*_NAMES, f"Name {rng.random()}"]),
    }
    missing_columns = [name for name in ATTRIBUTES if rng.random() < missing_rate]
    for name in [*missing_columns, *(MEASURES if rng.random() < 0.03 else ())]:
        record[name] = rng.choice([None, NAN]) if name in MEASURES else None
    return record


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(1969, 12, 31, 20, tzinfo=UTC) + timedelta(
        minutes=20 * rng.randrange(30)
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = [*rows, *rng.choices(rows, k=20), *[rows[0]] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    train_ids = [*rng.sample(range(-100, 400), 297), 2**40, 2**62, -(2**40)]
    test_ids = [*range(1000, 1117), *train_ids[:3]]
    row_id_pool = [*train_ids, *train_ids[:1] * 100, 5000, 5001]

    def make_message(message_id: int) -> dict:
        sent_at = _random_timestamp(rng)
        delay = timedelta(hours=rng.choice([0, 1, 72]), microseconds=rng.randrange(2))
        timestamps = {"sent_at": sent_at, "received_at": sent_at + delay}
        return {"message_id": message_id, **timestamps, **_random_passenger(rng, 0.3)}

    def make_patch(patch_id: int) -> dict:
        metadata = {
            "patch_id": patch_id,
            "row_id": rng.choice(row_id_pool),
            "patched_at": _random_timestamp(rng),
        }
        return {**metadata, **_random_passenger(rng, 0.8)}

    def make_scores(row_id: int) -> dict:
        options = rng.choice(
            [[0.5], [None, NAN], *[[None, NAN, 0, 0.2, 0.45, 0.6, 0.9, 1]] * 8]
        )
        return {
            "row_id": row_id,
            **{f"p_{name}": rng.choice(options) for name in VOTE_WEIGHTS},
        }

    def make_trial(trial_id: int) -> dict:
        keys = {
            "trial_id": trial_id,
            "study_id": trial_id // 3,
            "trial_no": trial_id % 3,
        }
        return {**keys, "model_name": "random_forest", "params": "{}"}

    def make_prediction(trial_id: int) -> dict:
        fold = rng.randrange(3 if trial_id == 4 else 5)
        prediction = rng.choice([0, 0, 1, 1, 2, None])
        row_id = rng.choice(row_id_pool)
        return {
            "trial_id": trial_id,
            "row_id": row_id,
            "fold": fold,
            "prediction": prediction,
        }

    predictions = [
        make_prediction(trial_id) for trial_id in (1, 3, 4, 5, 99) for _ in range(40)
    ]
    tied_predictions = [
        {**row, "trial_id": 2} for row in predictions if row["trial_id"] == 1
    ]
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in _MANIFESTS.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rng.shuffle(lines)
    return {
        "train_passengers": [
            {
                "row_id": row_id,
                **_random_passenger(rng),
                "transported": rng.random() < 0.45,
            }
            for row_id in train_ids
        ],
        "test_passengers": [
            {
                "row_id": row_id,
                **_random_passenger(rng),
                **({} if row_id % 9 else {"cabin": "H/1/Q"}),
            }
            for row_id in test_ids
        ],
        "manifest_lines": [
            {"line_id": line_id, **line} for line_id, line in enumerate(lines)
        ],
        "passenger_feed": _add_duplicates(
            rng, [make_message(message_id) for message_id in range(150)]
        ),
        "passenger_patches": _add_duplicates(
            rng, [*map(make_patch, range(150)), {**make_patch(150), "row_id": 5000}]
        ),
        "member_scores": [
            make_scores(row_id) for row_id in [*train_ids[:200], *test_ids[:100], 5000]
        ],
        "tuning_trials": [make_trial(trial_id) for trial_id in range(9)],
        "trial_predictions": _add_duplicates(rng, predictions + tied_predictions),
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)
