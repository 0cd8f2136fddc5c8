"""Loading CSV files whose column types nobody declared.

All columns are read as text. A table is stored in the types that its first rows suggest, and while
it is written every value is checked: whether the suggested type fits all of them, and which is the
first in file order, as a sample. The checks hold a few flags per column and merge between tasks, so
files of any size are looked at whole. Only where a later value rules out what the first rows
suggest are the files read again and the table stored anew.

A column gets the first of these types that fits every value: ``bigint``, ``double``, ``date`` in a
single format, else ``string``. White space around a number or a date makes it text, and so does a
second date format: such a column needs a rule of its own, not a guess.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import in_parallel
from tablewright.sources.files import CSV_OPTIONS, read_csv
from tablewright.sources.store import TableStore

# Order of the parts and the sign between them; month and day may be written with one digit.
DATE_FORMATS = {"yyyy-MM-dd": ("ymd", "-"), "yyyy/M/d": ("ymd", "/"), "M/d/yyyy": ("mdy", "/"), "d/M/yyyy": ("dmy", "/")}
WHOLE_NUMBER = r"^[+-]?\d+\z"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
EVERY_KIND = [("bigint", None), ("double", None), *(("date", f) for f in DATE_FORMATS)]
TEXT = ("string", None)
FIRST_ROWS = 1000
REPORT = "column_name string, ordinal bigint, inferred_type string, date_format string, sample_value string"


def is_whole_number(text: Column) -> Column:
    """Whether a text is a whole number within 64 bits."""
    return text.rlike(WHOLE_NUMBER) & text.try_cast("long").isNotNull()


def is_decimal_number(text: Column) -> Column:
    """Whether a text is a number that a double holds."""
    return text.rlike(DECIMAL_NUMBER) & (F.abs(text.try_cast("double")) < float("inf"))


def is_date(text: Column, fmt: str) -> Column:
    """Whether a text is a real date in one of ``DATE_FORMATS``."""
    return as_date(text, fmt).isNotNull()


def as_date(text: Column, fmt: str) -> Column:
    """The date that a text of that format stands for, null if it is none."""
    order, sign = DATE_FORMATS[fmt]
    shape = sign.join(r"(\d{4})" if part == "y" else r"(\d{1,2})" for part in order)
    iso = text if (order, sign) == ("ymd", "-") else F.regexp_replace(text, shape, "-".join(f"${order.index(part) + 1}" for part in "ymd"))
    return F.when(text.rlike(rf"^{shape}\z"), iso.try_cast("date"))


def _fits(text: Column, kind: str, fmt: str | None) -> Column:
    return is_date(text, fmt) if fmt else is_whole_number(text) if kind == "bigint" else is_decimal_number(text)


def _all_fit(text: Column, fits: Sequence[Column]) -> Column:
    """For each of ``fits``, whether it is true wherever ``text`` has a value; null without any."""
    return F.array(*[F.bool_and(F.when(text.isNotNull(), F.coalesce(fit, F.lit(False)))) for fit in fits])


def _checks(kinds: Mapping[str, list]) -> list[Column]:
    """For each column, whether each of its ``kinds`` fits all values."""
    texts = [F.col(f"`{name}`") for name in kinds]
    return [_all_fit(text, [_fits(text, *k) for k in possible]).alias(f"fits{i}") for i, (text, possible) in enumerate(zip(texts, kinds.values()))]


def _left(kinds: Mapping[str, list], checked: Mapping) -> dict[str, list]:
    """The ``kinds`` of each column that no value has ruled out."""
    return {name: [k for k, ok in zip(possible, checked[f"fits{i}"]) if ok is not False] for i, (name, possible) in enumerate(kinds.items())}


def suggested_kinds(texts: DataFrame) -> dict[str, list]:
    """The types and date formats of each column that the first rows leave."""
    first_rows = texts.sparkSession.createDataFrame(texts.head(FIRST_ROWS), texts.schema)
    kinds = dict.fromkeys(texts.columns, EVERY_KIND)
    return _left(kinds, first_rows.agg(*_checks(kinds)).first().asDict())


def _tried(possible: list) -> list:
    """What to check on all rows: the first type left, or every type for a column without values so far."""
    return possible if possible == EVERY_KIND else possible[:1]


def checked_while_read(raw: DataFrame, place: str, kinds: Mapping[str, list], seen: Observation) -> tuple[DataFrame, list[tuple]]:
    """``raw`` in the types that ``kinds`` suggests, and these types; all values are checked while it is read.

    ``seen`` then tells for each column whether the types tried fit, and its first value by ``place``.
    """
    suggested = [(name, i, *(TEXT if len(_tried(possible)) != 1 else possible[0])) for i, (name, possible) in enumerate(kinds.items(), 1)]
    texts = [f"{place}_{i}" for i in range(len(kinds))]
    both = cast_columns(raw, suggested, also=[F.col(f"`{place}`"), *[F.col(f"`{name}`").alias(t) for name, t in zip(kinds, texts)]])
    checks = []
    for i, (name, possible) in enumerate(kinds.items()):
        text, value, tried = F.col(f"`{texts[i]}`"), F.col(f"`{name}`"), _tried(possible)
        if len(tried) == 1:  # the value is at hand, and null where the text does not fit
            fits = [F.abs(value) < float("inf") if tried[0][0] == "double" else value.isNotNull()]
        else:
            fits = [_fits(text, *k) for k in tried]
        checks += [_all_fit(text, fits).alias(f"fits{i}"),
                   F.min_by(text, F.when(text.isNotNull(), F.col(f"`{place}`"))).alias(f"sample{i}")]
    return both.observe(seen, *checks).select(*[F.col(f"`{name}`") for name in kinds]), suggested


def infer_columns(raw: DataFrame, kinds: Mapping[str, list], checked: Mapping) -> list[tuple[str, int, str, str | None, str | None]]:
    """Name, position from 1, type, date format and sample value of every text column of ``raw``.

    ``kinds`` is what the first rows suggest and ``checked`` what all rows say about it. Where they
    rule it out, the other types left are tried on all rows. A column without values is text.
    """
    tried = {name: _tried(possible) for name, possible in kinds.items()}
    fitting = _left(tried, checked)
    others = {name: kinds[name][len(tried[name]):] for name in kinds if not fitting[name]}
    others = {name: possible for name, possible in others.items() if possible}
    if others:
        fitting |= _left(others, raw.agg(*_checks(others)).first().asDict())
    samples = [checked[f"sample{i}"] for i in range(len(kinds))]
    return [(name, i, *(possible[0] if possible and sample is not None else TEXT), sample)
            for i, ((name, possible), sample) in enumerate(zip(fitting.items(), samples), 1)]


def _typed(text: Column, kind: str, fmt: str | None) -> Column:
    """The value of a text in a type, null if it does not fit; a number too large for a double is infinite."""
    if kind == "date":
        return as_date(text, fmt)
    return text if kind == "string" else F.when(text.rlike(WHOLE_NUMBER if kind == "bigint" else DECIMAL_NUMBER), text.try_cast(kind))


def cast_columns(raw: DataFrame, found: Sequence[tuple], also: Sequence[Column] = ()) -> DataFrame:
    """The text columns of ``raw`` in the types that ``infer_columns`` found, and the columns ``also``."""
    return raw.select(*[_typed(F.col(f"`{name}`"), kind, fmt).alias(name) for name, _, kind, fmt, *_ in found], *also)


def read_untyped_csv(spark: SparkSession, path: str | Sequence[str]) -> tuple[DataFrame, str]:
    """CSV files with a header, every column as text under the header's names, and the name of a last column that rises in file order."""
    header = spark.read.options(**CSV_OPTIONS).csv(path if isinstance(path, str) else list(path)).columns
    place = max(header, key=len) + "_order"
    return read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in header]), place=place), place


def load_inferred_csv(spark: SparkSession, files: Mapping[str, str | Sequence[str]], store_root: str) -> DataFrame:
    """Store each entry of ``files`` (table name to CSV path) as a typed table, all in one commit.

    Every row is kept. Returns what was found for each column of each table.
    """
    def begin(name: str) -> tuple[DataFrame, str, dict[str, list]]:
        raw, place = read_untyped_csv(spark, files[name])
        return raw, place, suggested_kinds(raw.drop(place))

    begun = dict(zip(files, in_parallel(begin, files)))
    seen = {name: Observation() for name in files}
    typed = {name: checked_while_read(*begun[name], seen[name]) for name in files}
    found = {}

    def corrected(name: str) -> DataFrame | None:
        raw, _, kinds = begun[name]
        found[name] = infer_columns(raw, kinds, seen[name].get)
        as_suggested = [column[:4] for column in found[name]] == typed[name][1]
        return None if as_suggested else cast_columns(raw, found[name])

    TableStore(spark, store_root).publish({n: table for n, (table, _) in typed.items()}, list(files), after_table=corrected)
    rows = [(name, *column) for name in files for column in found[name]]
    return spark.createDataFrame(rows, f"table_name string, {REPORT}")
