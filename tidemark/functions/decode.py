"""Decoding of JSON click payloads into typed clicks.

A payload is accepted when it is valid UTF-8 and its first JSON value, after
white space, is an object; any text after that object is ignored. Keys match
case-sensitively, unknown keys are ignored and a repeated key keeps its last
value. Text fields are parsed as strings and the four typed fields as VARIANT, so
their exact JSON kind is known; the typing rules below are then plain
column expressions evaluated once per row:

* text fields take a JSON string as is and any other value as its compact
  JSON text;
* ``cart_amount`` takes a number or numeric text;
* ``date`` takes an integer, or a number or numeric text truncated toward
  zero, and must lie in years 1 to 9999;
* ``init_session`` takes a boolean, the text ``true`` or ``false``, or a
  number (non-zero is true);
* ``category`` takes an array of strings.

An absent key or a JSON null gives 0.0, 0, false or null. Any present value
that breaks these rules rejects the whole record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import CLICK_COLUMNS

# Strict JSON: no single quotes, no NaN or Infinity, no comments.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# Fields with a typing rule.
TYPED_FIELDS = ("cart_amount", "date", "init_session", "category")

# Fields whose JSON kind decides how they are read: they are parsed as
# VARIANT. All others are parsed as STRING: a JSON string gives its content
# and any other value its compact JSON text. That is enough for cart_amount
# and date, which take a number and numeric text alike.
KIND_FIELDS = {"init_session": "init_kind", "category": "items_kind"}

PARSE_SCHEMA = ", ".join(
    f"{name} {'VARIANT' if name in KIND_FIELDS else 'STRING'}" for name in CLICK_COLUMNS
) + ", _corrupt STRING"

# Valid click dates: 0001-01-01T00:00:00.000Z to 9999-12-31T23:59:59.999Z.
MIN_DATE_MS = -62135596800000
MAX_DATE_MS = 253402300799999

# Text that reads as a decimal number, with optional sign, fraction and exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# JSON white space that may precede the first value.
JSON_WHITESPACE = " \t\n\r"

NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")



def payload_text(value: Column) -> Column:
    """Raw payload bytes as text, without validation (null stays null)."""
    return value.cast("string")


def readable_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(text: Column) -> Column:
    return F.is_valid_utf8(text)


def starts_with_object(text: Column) -> Column:
    """True when the first non-white-space character is an opening brace."""
    return F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")


def parse_fields(text: Column) -> Column:
    """Parse the first JSON value into a struct of VARIANT click fields.

    ``_corrupt`` is set when the first value is not a complete object.
    """
    return F.from_json(text, PARSE_SCHEMA, JSON_OPTIONS)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_missing(v: Column, kind: Column) -> Column:
    return v.isNull() | (kind == "VOID")


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL")


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))


def _whole_number(text: Column) -> Column:
    # Plain integers take the fast cast. Decimal to long truncates toward zero; overflow gives null.
    return F.when(text.rlike(NUMERIC_TEXT), F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,18)").try_cast("bigint")))


# What the typing rules of a field look at more than once: read into columns of their own, since
# generated code would evaluate it again for each use. Numbers come as the field's text.
READ = {
    "number": lambda parsed: _number(parsed["cart_amount"]),
    "millis": lambda parsed: _whole_number(parsed["date"]),
    "init_kind": lambda parsed: _kind(parsed["init_session"]),
    "items_kind": lambda parsed: _kind(parsed["category"]),
    "items": lambda parsed: F.try_variant_get(parsed["category"], "$", "array<string>"),
}


def _cart_amount(v: Column, read: dict[str, Column]) -> tuple[Column, Column]:
    return F.coalesce(read["number"], F.lit(0.0)), v.isNull() | read["number"].isNotNull()


def _date(v: Column, read: dict[str, Column]) -> tuple[Column, Column]:
    return F.coalesce(read["millis"], F.lit(0).cast("bigint")), v.isNull() | read["millis"].between(MIN_DATE_MS, MAX_DATE_MS)


def _init_session(v: Column, read: dict[str, Column]) -> tuple[Column, Column]:
    kind = read["init_kind"]
    missing = _is_missing(v, kind)
    number = _is_number(kind)
    word = (kind == "STRING") & v.cast("string").isin("true", "false")
    value = (
        F.when(missing, F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(number, F.try_variant_get(v, "$", "double") != 0)
        .otherwise(v.cast("string") == "true")
    )
    return value, missing | (kind == "BOOLEAN") | number | word


def _category(v: Column, read: dict[str, Column]) -> tuple[Column, Column]:
    kind, items = read["items_kind"], read["items"]
    # No null element: ascending sort puts nulls first. (A lambda here would
    # take the whole decode out of generated code.)
    has_null = (F.size(items) > 0) & F.try_element_at(F.sort_array(items), F.lit(1)).isNull()
    return items, _is_missing(v, kind) | (kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~has_null)


def decode_columns(text: Column) -> tuple[dict[str, Column], Column]:
    """Typed click columns and the acceptance flag for payload ``text``.

    Returns ``({field: column}, accepted)``. Values of rejected rows are
    meaningless and must be filtered out with the flag.
    """
    return decode_fields(text, parse_fields(text))


def with_decoded(df: DataFrame, text_col: str, flag: str = "accepted", keep_kinds: bool = False) -> DataFrame:
    """Add the 17 typed click columns and the acceptance flag to ``df``.

    The payload is parsed once per row into a struct column, and what the
    typing rules look at (``READ``) is computed once in the next projection.
    The typed columns are then produced by one generator, which keeps the
    optimizer from copying the parse into every filter or projection that
    reads them. With ``keep_kinds`` each typed field gets ``missing_<field>``:
    true when its key is absent or holds JSON null, before defaults.
    """
    parsed_col = "__parsed"
    keep = [c for c in df.columns if c not in CLICK_COLUMNS and c != flag]
    staged = df.withColumn(parsed_col, parse_fields(F.col(text_col)))
    staged = staged.withColumns({f"__{name}": of(F.col(parsed_col)) for name, of in READ.items()})
    columns, accepted = decode_fields(F.col(text_col), F.col(parsed_col), {name: F.col(f"__{name}") for name in READ})
    extra = []
    if keep_kinds:
        for n in TYPED_FIELDS:
            raw = F.col(parsed_col)[n]
            absent = _is_missing(raw, F.col(f"__{KIND_FIELDS[n]}")) if n in KIND_FIELDS else raw.isNull()
            extra.append(absent.alias(f"missing_{n}"))
    decoded = F.struct(*[value.alias(name) for name, value in columns.items()], accepted.alias(flag), *extra)
    return staged.select(*keep, F.inline(F.array(decoded)))


def decode_fields(text: Column, parsed: Column,
                  read: dict[str, Column] | None = None) -> tuple[dict[str, Column], Column]:
    """Like ``decode_columns``, for a payload parsed by ``parse_fields``.
    ``read``: the columns of ``READ``, where they are computed already."""
    read = read or {name: of(parsed) for name, of in READ.items()}
    columns: dict[str, Column] = {}
    checks = [
        text.isNotNull(),
        is_valid_utf8(text),
        starts_with_object(text),
        parsed.isNotNull(),
        parsed["_corrupt"].isNull(),
    ]
    special = {
        "cart_amount": _cart_amount,
        "date": _date,
        "init_session": _init_session,
        "category": _category,
    }
    for name in CLICK_COLUMNS:
        v = parsed[name]
        if name in special:
            value, ok = special[name](v, read)
            checks.append(F.coalesce(ok, F.lit(False)))
        else:
            value = v
        columns[name] = value
    accepted = checks[0]
    for check in checks[1:]:
        accepted = accepted & check
    return columns, F.coalesce(accepted, F.lit(False))
