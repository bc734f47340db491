"""Inject edge-case rows into a copy of the input tables. All values, including malformed CSV lines, are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txnrisk.schema import DEVICE_SCHEMA, PAYMENT_SCHEMA

LOOKUP_TABLES = ("email_providers", "risky_addr1", "risky_addr2", "flagged_browsers")

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    "Unknown",
    None,
    "",
    " padded ",
    'a,"b"',
    "it's \\ `x`",
    "é",
    "é",
    "￮",
    "\U0001f600",
]
CODES = [None, 999.0, 999.7, -0.5, 0.0, 150.9, -3.5, 87.0, 87.5, 5e9]
SECONDS = [0, -5, 3599, 86399, 86400, 604800, -604801, 36287, 36288, 2**40]
COUNTS = [None, -0.5, -1.5, 0.4, 1.0, 1.9, 2.0, 2.1, 7.0, 1e6]
SCREEN_SIZES = [
    "1024x 768",
    "800x0",
    "999x1",
    "bad",
    " +4 x-2 ",
    "4x2x9",
    "4X2",
    "4x2\n",
    "٤x٢",
    "4.0x2",
    "x",
    "4\tx2",
]
OPERATING_SYSTEMS = [
    "Linux Android",
    "android",
    "Windows Mac",
    "iOS Linux",
    "Android Windows",
    None,
    "",
]
# Cards with a zero mean amount, zero variance, or a single transaction.
AMOUNTS_BY_CARD = {
    7.25: [1.0, -1.0],
    7.5: [0.1, 0.1, 0.1],
    7.75: [4e9],
    8.0: [0.0, 0.0],
}


def build_edge_case_dataset(source_dir: Path, target_dir: Path) -> None:
    transforms = {
        "train_transaction": _add_train_edge_cases,
        "test_transaction": _add_test_edge_cases,
        "train_identity": _add_device_edge_cases,
        "test_identity": _add_device_edge_cases,
        "legacy_scores": _add_score_edge_cases,
        "csv_lines": _add_csv_edge_cases,
        **dict.fromkeys(LOOKUP_TABLES, list),
    }
    for name, transform in transforms.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
            target_dir / f"{name}.parquet",
        )


def _overwrite_columns(rows, **columns):
    for name, values in columns.items():
        for row, value in zip(rows, values):
            row[name] = value


def _deduplicate(rows):
    return list({row["transactionid"]: row for row in rows}.values())


def _add_train_edge_cases(rows):
    _overwrite_columns(rows[::3], card1=[4242.0] * len(rows))
    _overwrite_columns(
        rows,
        card4=TEXTS,
        m4=TEXTS,
        p_emaildomain=TEXTS,
        transactiondt=SECONDS,
        c3=COUNTS,
        c12=COUNTS[::-1],
    )
    _overwrite_columns(
        rows[10:], card1=CODES, card3=CODES, card5=CODES[::-1], addr1=CODES, addr2=CODES
    )
    cards, amounts = zip(
        *(
            (card, amount)
            for card, amounts in AMOUNTS_BY_CARD.items()
            for amount in amounts
        )
    )
    _overwrite_columns(rows[20:], card1=cards, transactionamt=amounts, d15=amounts)
    _overwrite_columns(
        rows,
        dist2=[None] * len(rows),
        c14=[0.1] * len(rows),
        v1=[None, None, 1.0, 0.0, 0.5] * len(rows),
    )
    rows[-1] = rows[-6] | {"transactionid": rows[-1]["transactionid"]}
    # Two payments that differ only in which of two adjacent columns is null.
    rows[-7] |= {"v20": 1.0, "v21": None}
    rows[-2] = rows[-7] | {
        "transactionid": rows[-2]["transactionid"],
        "v20": None,
        "v21": 1.0,
    }
    return rows


def _add_test_edge_cases(rows):
    rows = _deduplicate(rows)
    _overwrite_columns(
        rows,
        card4=[*TEXTS, "new"],
        m4=TEXTS[::-1],
        card1=[*CODES, *AMOUNTS_BY_CARD, 4242.0],
        card3=CODES,
    )
    _overwrite_columns(rows, transactiondt=SECONDS, c3=COUNTS, dist2=COUNTS)
    return rows + rows[:5] + [rows[14]] * (len(rows) // 2)


def _add_device_edge_cases(rows):
    rows = _deduplicate(rows)
    _overwrite_columns(
        rows,
        id_33=SCREEN_SIZES,
        id_30=OPERATING_SYSTEMS,
        id_31=TEXTS,
        deviceinfo=[*TEXTS, "long name " * 3000],
    )
    return (rows + [rows[0] | {"transactionid": 1}] + [rows[3]] * (len(rows) // 2))[
        ::-1
    ]


def _add_score_edge_cases(rows):
    transaction_ids = sorted({row["transactionid"] for row in rows})
    constant_scores = [
        {"transactionid": transaction_id, "scorer": "constant", "score": 0.5}
        for transaction_id in transaction_ids
    ]
    null_scores = [
        {"transactionid": transaction_ids[0], "scorer": "silent", "score": None}
    ]
    unmatched_scores = [{"transactionid": 2, "scorer": "unmatched", "score": 1.0}]
    return rows + constant_scores + null_scores + unmatched_scores + [rows[0]] * 200


def make_csv_line(names, **overrides):
    """Build a CSV line for the header ``names`` from valid defaults and any field ``overrides``."""
    fields = {
        "transactionid": "1",
        "isfraud": "0",
        "transactiondt": "5",
        "transactionamt": "2.5",
    } | overrides
    return ",".join(fields.get(name, "") for name in names)


def _add_csv_edge_cases(rows):
    payment_columns = ["ignored", *reversed(PAYMENT_SCHEMA.types)]
    raw_numbers = [
        "1.25e2",
        "+19.9",
        ".5",
        "5.",
        '"7"',
        '"NA"',
        "1e999",
        "Infinity",
        "0x10",
        "1d",
        " 1",
        "1_0",
        "-",
        "ten",
    ]
    raw_ids = [
        "+11",
        "9223372036854775807",
        "9223372036854775808",
        "1.0",
        "1e3",
        "NULL",
        " 12",
    ]
    payment_lines = [
        ",".join(payment_columns).upper(),
        *(
            make_csv_line(payment_columns, transactionid=str(100 + i), v150=value)
            for i, value in enumerate(raw_numbers)
        ),
        *(make_csv_line(payment_columns, transactionid=value) for value in raw_ids),
        *(
            make_csv_line(payment_columns, isfraud=value)
            for value in ["2", "", "1.0", '"1"']
        ),
        make_csv_line(payment_columns, transactionamt="N/A"),
        make_csv_line(
            payment_columns,
            ignored='"x,y"',
            card4='"a,""b"""',
            productcd=" W ",
            m1='""',
        ),
        "",
        make_csv_line(payment_columns) + ",",
        make_csv_line(payment_columns)[5:],
        ",".join(payment_columns).upper(),
    ]
    device_columns = list(DEVICE_SCHEMA.types)
    lines_by_file = {
        "transaction_9.csv": payment_lines,
        "transaction_10.csv": [
            ",".join(payment_columns),
            make_csv_line(payment_columns, card4="from a smaller file name"),
        ],
        "identity_9.csv": [
            ",".join(f'"{name}"' for name in device_columns),
            *[make_csv_line(device_columns, id_33="4x3")] * 40,
        ],
    }
    new_lines = (
        (file_name, line_no, text)
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    )
    columns = ("line_id", "file_name", "line_no", "line_text")
    return rows + [
        dict(zip(columns, (-i, *line))) for i, line in enumerate(new_lines, start=1)
    ]
