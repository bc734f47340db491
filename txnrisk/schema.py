"""Names, types and groups of the payment and device columns that the models use."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from txnrisk.functions.wide import ArrayColumnGroups, pack_columns

KEY = "transactionid"
LABEL = "isfraud"
SCORE = "score"
TIME_SECONDS = "transactiondt"
AMOUNT = "transactionamt"


def numbered_columns(
    prefix: str, first: int, last: int, digits: int = 1
) -> tuple[str, ...]:
    """Return the column names from ``prefix + first`` to ``prefix + last`` inclusive, zero-padded to ``digits``."""
    return tuple(f"{prefix}{number:0{digits}}" for number in range(first, last + 1))


DIST_COLUMNS = numbered_columns("dist", 1, 2)
C_COLUMNS = numbered_columns("c", 1, 14)
D_COLUMNS = numbered_columns("d", 1, 15)
M_COLUMNS = numbered_columns("m", 1, 9)
V_COLUMNS = numbered_columns("v", 12, 338)

# The models only use the V and D blocks as a whole, so each is packed into one array column. A join or sort copies
# an array in a single operation, whereas hundreds of scalar columns would each need their own generated code.
V_VALUES = "v_values"
D_VALUES = "d_values"
BLOCKS = {V_VALUES: V_COLUMNS, D_VALUES: D_COLUMNS}

# These counts are so skewed that only the buckets 0, 1 and 2+ are informative.
CAPPED_COUNT_COLUMNS = ("c3", "c4", "c7", "c8", "c10", "c12")
UNCAPPED_COUNT_COLUMNS = tuple(
    name for name in C_COLUMNS if name not in CAPPED_COUNT_COLUMNS
)

CARD_CODES = ("card1", "card2", "card3", "card5")
ADDRESS_CODES = ("addr1", "addr2")

_ID_COLUMNS = numbered_columns("id_", 1, 20, digits=2) + numbered_columns("id_", 28, 38)
_ID_STRING_COLUMNS = (
    ("id_12", "id_15", "id_16")
    + numbered_columns("id_", 28, 31)
    + numbered_columns("id_", 33, 38)
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"{source} lacks needed columns: {', '.join(self.columns)}")


@dataclass(frozen=True)
class TableSchema:
    """The expected schema of one kind of input table.

    ``types`` maps each column name to its SQL type, ``filled`` lists the non-nullable columns,
    and ``optional`` lists the columns that an input may omit. ``arrays`` defines groups of double columns that
    are packed into array columns on read.
    """

    kind: str
    types: dict[str, str]
    filled: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    arrays: ArrayColumnGroups = field(default_factory=dict)

    @property
    def needed(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    def of_type(self, *sql_types: str) -> list[str]:
        return [name for name, sql_type in self.types.items() if sql_type in sql_types]

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename, cast and pack ``df`` to match this schema. Raise ``MissingColumnsError`` if required columns are absent."""
        input_columns = {name.lower(): (name, sql_type) for name, sql_type in df.dtypes}
        packed_columns = [name for name in self.arrays if name in input_columns]
        missing_columns = set(self.needed).difference(
            input_columns, *(self.arrays[name] for name in packed_columns)
        )
        if missing_columns:
            raise MissingColumnsError(f"The {self.kind} input", missing_columns)
        select_exprs = (
            (
                name
                if input_columns[name] == (name, sql_type)
                else f"CAST({input_columns[name][0]} AS {sql_type}) AS {name}"
            )
            for name, sql_type in self.types.items()
            if name in input_columns
        )
        return pack_columns(df.selectExpr(*select_exprs, *packed_columns), self.arrays)


PAYMENT_SCHEMA = TableSchema(
    kind="transaction",
    types={
        KEY: "bigint",
        LABEL: "int",
        TIME_SECONDS: "bigint",
        AMOUNT: "double",
        "productcd": "string",
        **{
            name: "double" if name in CARD_CODES else "string"
            for name in numbered_columns("card", 1, 6)
        },
        **dict.fromkeys(ADDRESS_CODES + DIST_COLUMNS, "double"),
        "p_emaildomain": "string",
        "r_emaildomain": "string",
        **dict.fromkeys(C_COLUMNS + D_COLUMNS, "double"),
        **dict.fromkeys(M_COLUMNS, "string"),
        **dict.fromkeys(V_COLUMNS, "double"),
    },
    filled=(KEY, TIME_SECONDS, AMOUNT),
    optional=(LABEL,),
    arrays={V_VALUES: V_COLUMNS},
)
LABELLED_PAYMENT_SCHEMA = replace(PAYMENT_SCHEMA, optional=())

DEVICE_SCHEMA = TableSchema(
    kind="identity",
    types={
        KEY: "bigint",
        **{
            name: "string" if name in _ID_STRING_COLUMNS else "double"
            for name in _ID_COLUMNS
        },
        "devicetype": "string",
        "deviceinfo": "string",
    },
    filled=(KEY,),
)

WATCH_LIST_SCHEMAS = (
    TableSchema("email_providers", {"email_domain": "string", "provider": "string"}),
    TableSchema("risky_addr1", {"addr_code": "bigint", "risk_index": "int"}),
    TableSchema("risky_addr2", {"addr_code": "bigint", "risk_index": "int"}),
    TableSchema("flagged_browsers", {"browser": "string"}),
)
