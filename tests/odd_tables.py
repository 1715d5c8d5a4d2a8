"""Synthetic raw tables that cover edge cases for the tests.

The data is skewed: one client has a third of the purchase lines. Some IDs differ only in case, padding or Unicode
normalization. The tables include nulls, duplicate rows, tied scores, and timestamps at midnight, on window boundaries
and in a daylight-saving gap.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from basketlift.sources import schemas

CUTOFF = datetime(2024, 4, 3)
HOUSE_CARD = "house"
EDGE_CASE_IDS = [
    "a",
    "A",
    " a",
    "a ",
    "007",
    "7",
    "1e3",
    "\u00e9",
    "e\u0301",
    "\uff26",
    "\U0001f600",
    'q"q',
    "x,y",
    "b\\",
]
CLIENT_IDS = [HOUSE_CARD, *EDGE_CASE_IDS, *(f"c{number:03d}" for number in range(165))]
GENDERS = ["F", "F", "F", "M", "M", "U", "f", " F", "it's", "${env:HOME}"]
FILE_TABLE_SCHEMA = StructType(
    [StructField("file_name", schemas.TEXT), StructField("content", schemas.TEXT)]
)
PURCHASE_HEADER = ",".join(schemas.PURCHASES.names)
PURCHASE_RECORD = "c1,t1,2024-03-01 10:00:00,1,0,0,0,99.5,s1,p1,2,99,"

# Synthetic CSV exports, deliberately malformed.
PURCHASE_FILES = {
    "plain.csv": f"{PURCHASE_HEADER}\n{PURCHASE_RECORD}\n{PURCHASE_RECORD}",
    "same content.csv": f"{PURCHASE_HEADER}\n{PURCHASE_RECORD}\n{PURCHASE_RECORD}",
    "remark+100%.csv": f'\r\n \r\nremark,{PURCHASE_HEADER}\r\n"a, ""b""",{PURCHASE_RECORD},surplus\r\n\t\r\n,c2,NA\r\n',
    "damaged.csv": f"{PURCHASE_HEADER}\n"
    + 'c3,t3,2024-02-30,"12,50",3 pcs,1e999,null, 1.5e1 ,007,"",.5,5.,0x10\n' * 2,
    "joined.csv": f"{PURCHASE_HEADER}\n{PURCHASE_RECORD}\n{PURCHASE_HEADER}\n{PURCHASE_HEADER}\n",
    "header only.csv": PURCHASE_HEADER,
    "byte order mark.csv": f"\ufeff{PURCHASE_HEADER}\n",
    "narrow.csv": "store_id,client_id\ns1,c1\ns2,c2\n",
    "headless.csv": PURCHASE_RECORD,
    "blank.csv": "\n  \n",
    "nothing.csv": "",
}
CLIENT_FILES = {
    "_north/cards: 1.gz": 'age,"client_id",gender,age,first_redeem_date,first_issue_date\n4e1,007, F,9,<NA>,2024-03-10',
    ".south": "client_id,first_issue_date,first_redeem_date,age,gender\nNA,10.03.2024,2024-03-10 02:30:00\n",
}


def write_table(path: Path, schema: StructType, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write(output_dir: Path) -> None:
    rng = random.Random(7)

    def inject_nulls(*values):
        return tuple(None if rng.random() < 0.08 else value for value in values)

    def make_purchase_time() -> datetime:
        boundary_time = CUTOFF - timedelta(
            days=rng.choice([0, 1, 7, 8, 30, 31, 90, 91]),
            microseconds=rng.choice([-1, 0, 1]),
        )
        random_time = CUTOFF - timedelta(seconds=rng.randrange(-5 * 86400, 120 * 86400))
        return rng.choice(
            [
                boundary_time,
                datetime(2024, 3, 10, 2, 30),
                random_time,
                random_time,
                random_time,
            ]
        )

    def make_purchase_lines(n_receipts: int) -> list[tuple]:
        rows = []
        for _ in range(n_receipts):
            client_id = (
                HOUSE_CARD
                if rng.random() < 1 / 3
                else rng.choice([*CLIENT_IDS[:-20], "no card"])
            )
            points = (
                rng.randrange(300) / 10,
                rng.choice([0, 50]),
                -rng.randrange(40),
                rng.choice([0.0, -0.0, -5]),
            )
            amount = rng.randrange(-20_000, 200_000) / 100
            store_id = rng.choice(EDGE_CASE_IDS[:6])
            receipt = inject_nulls(
                client_id,
                f"t{rng.randrange(700)}",
                make_purchase_time(),
                *points,
                amount,
                store_id,
            )
            for _ in range(rng.randint(1, 5)):
                item = inject_nulls(
                    f"p{rng.randrange(45)}",
                    rng.randrange(-2, 20) / 4,
                    rng.randrange(500),
                    40,
                )
                rows += [receipt + item] * rng.choice([1, 1, 1, 1, 3])
        return rows

    def make_client(client_id: str) -> tuple:
        issued_at = CUTOFF - timedelta(seconds=rng.randrange(2 * 86400, 900 * 86400))
        redeemed_at = issued_at + timedelta(hours=12 * rng.randrange(-3, 500))
        age = (
            rng.choice([-7000, 0, 1985])
            if rng.random() < 0.05
            else rng.randrange(18, 80)
        )
        return (
            client_id,
            *inject_nulls(issued_at, redeemed_at, age, rng.choice(GENDERS)),
        )

    def make_product(index: int) -> tuple:
        levels = (rng.choice(["A", "a", "B", "C"]), "l2", "l3", "l4")
        flags = (rng.randint(0, 1), rng.randint(0, 1))
        return (
            f"p{index}",
            *inject_nulls(*levels, index % 4, 'the "best", really', "v", 0.5, *flags),
        )

    newest_client = (CLIENT_IDS[1], CUTOFF - timedelta(days=1), None, 30, "N")
    train_ids = CLIENT_IDS[::3] + CLIENT_IDS[2::3]
    test_ids = [*CLIENT_IDS[1::3], CLIENT_IDS[3]]
    scored_schema = StructType(
        [*schemas.SCORED_CLIENTS, StructField("rule_score", schemas.NUMBER)]
    )
    scores = [
        inject_nulls(rng.choice([0.0, -0.0, 0.5, rng.gauss()]), rng.randint(1, 3))
        for _ in CLIENT_IDS
    ]
    tables = {
        "loyalty_clients": (
            schemas.CLIENTS,
            [
                make_client(HOUSE_CARD),
                newest_client,
                *map(make_client, CLIENT_IDS[2:-6]),
            ],
        ),
        "products": (schemas.PRODUCTS, [make_product(index) for index in range(40)]),
        "purchases": (schemas.PURCHASES, make_purchase_lines(600)),
        "late_purchases": (
            schemas.LATE_PURCHASES,
            [
                (*line, date(2024, 4, rng.randint(10, 11)))
                for line in make_purchase_lines(80)
            ],
        ),
        "uplift_train": (
            schemas.UPLIFT_TRAIN,
            [
                (client_id, *inject_nulls(rng.randint(0, 1), rng.randint(0, 1)))
                for client_id in train_ids
            ],
        ),
        "uplift_test": (schemas.UPLIFT_TEST, [(client_id,) for client_id in test_ids]),
        "scored_clients": (
            scored_schema,
            [
                (client_id, rng.randint(0, 1), rng.randint(0, 1), *pair)
                for client_id, pair in zip(CLIENT_IDS, scores)
            ],
        ),
        "client_files": (FILE_TABLE_SCHEMA, list(CLIENT_FILES.items())),
        "purchase_files": (
            FILE_TABLE_SCHEMA,
            [*PURCHASE_FILES.items(), ("lost.csv", None)],
        ),
    }
    for name, (schema, rows) in tables.items():
        write_table(output_dir / f"{name}.parquet", schema, rows)
