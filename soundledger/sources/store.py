"""The store's eight tables, their declared schemas and the two clean views
every report starts from: current invoices and distinct order lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "genre",
    "media_type",
    "artist",
    "album",
    "track",
    "patron",
    "invoice",
    "invoice_line",
)

SCHEMAS: dict[str, str] = {
    "genre": "genre_id bigint, name string",
    "media_type": "media_type_id bigint, name string",
    "artist": "artist_id bigint, name string",
    "album": "album_id bigint, title string, artist_id bigint",
    "track": (
        "track_id bigint, name string, album_id bigint, media_type_id bigint, "
        "genre_id bigint, composer string, milliseconds int, bytes bigint, "
        "unit_price decimal(10,2)"
    ),
    "patron": (
        "customer_id bigint, first_name string, last_name string, company string, "
        "address string, city string, state string, country string, "
        "postal_code string, phone string, fax string, email string"
    ),
    "invoice": (
        "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, "
        "billing_address string, billing_city string, billing_state string, "
        "billing_country string, billing_postal_code string, total decimal(10,2), "
        "recorded_at timestamp_ntz"
    ),
    "invoice_line": (
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, "
        "unit_price decimal(10,2), quantity int"
    ),
}


def _field(spec: str) -> T.StructField:
    name, kind = spec.strip().split(" ", 1)
    simple = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
              "timestamp_ntz": T.TimestampNTZType()}
    if kind in simple:
        return T.StructField(name, simple[kind], True)
    precision, scale = kind[len("decimal("):-1].split(",")
    return T.StructField(name, T.DecimalType(int(precision), int(scale)), True)


def schema_of(table: str) -> T.StructType:
    """The declared schema of one store table; every field is nullable so
    that audits can see missing values."""
    return T.StructType([_field(c) for c in SCHEMAS[table].split(", ")])


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def read_table(spark: SparkSession, path: str, table: str, strict: bool = True) -> DataFrame:
    """Read one table's Parquet files.

    ``strict`` compares the files' own schema (from the Parquet footers) with
    the declared one and fails on any difference; otherwise the declared
    schema is applied without inferring anything. Either way the scan stays
    lazy, so filters and column pruning still reach the files.
    """
    expected = schema_of(table)
    if not strict:
        return spark.read.schema(expected).parquet(path)
    df = spark.read.parquet(path)
    found = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    wanted = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if found != wanted:
        raise SchemaMismatch(f"{table} at {path}: expected {wanted}, found {found}")
    return df


@dataclass(frozen=True)
class Store:
    """DataFrames of the eight raw store tables."""

    genre: DataFrame
    media_type: DataFrame
    artist: DataFrame
    album: DataFrame
    track: DataFrame
    patron: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    #: The two clean views where they are stored; otherwise each report works them out.
    stored_invoices: DataFrame | None = None
    stored_lines: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str, strict: bool = False) -> "Store":
        """Load the tables from ``root/<table>.parquet`` with their declared
        schemas (``strict`` also checks each file's schema first)."""
        root = root.rstrip("/")
        return cls(**{t: read_table(spark, f"{root}/{t}.parquet", t, strict) for t in TABLES})

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Store":
        return cls(**{t: frames[t] for t in TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Store":
        current = {t: getattr(self, t) for t in TABLES}
        current.update(frames)
        return Store(**current)

    # The two clean views shared by almost every report.
    def current_invoices(self) -> DataFrame:
        return current_versions(self.invoice) if self.stored_invoices is None else self.stored_invoices

    def lines(self) -> DataFrame:
        return distinct_lines(self.invoice_line) if self.stored_lines is None else self.stored_lines

    def line_rows(self) -> DataFrame:
        """Order lines that may hold copies, for reports that need no others removed."""
        return self.invoice_line if self.stored_lines is None else self.stored_lines


def current_versions(invoice: DataFrame, key: str = "invoice_id", version: str = "recorded_at") -> DataFrame:
    """One row per key: the row with the latest version timestamp.

    Rows that tie on (key, version) are exact copies, so any of them may stand
    for the group. ``row_number() <= 1`` lets Spark insert a partial group limit
    before the shuffle, so a key with very many copies or versions is reduced
    to one row per map task and never lands whole in one reducer.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return invoice.withColumn("_v", F.row_number().over(w)).where(F.col("_v") <= 1).drop("_v")


def distinct_lines(invoice_line: DataFrame) -> DataFrame:
    """Order lines with re-delivered copies (same invoice_line_id) kept once.

    Copies are identical rows, so de-duplicating on the id alone is exact; the
    hash aggregate combines copies map-side before the shuffle.
    """
    return invoice_line.dropDuplicates(["invoice_line_id"])


def amount(lines: DataFrame) -> F.Column:
    """Line amount: unit price times quantity, null when quantity is null."""
    return lines["unit_price"] * lines["quantity"]
