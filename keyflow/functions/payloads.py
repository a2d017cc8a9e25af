"""Typed views of JSON payloads, with bad-record flags instead of failures.

Payloads are parsed once into a VARIANT (``try_parse_json``) so that field types
can be checked exactly: the JSON integer ``74``, the number ``74.0`` and the
string ``"74"`` stay distinguishable, which a schema-driven ``from_json`` would
blur. Everything here is a native column expression evaluated inside the scan
stage; nothing runs in Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Signed 64-bit integer written as decimal digits.
_INT_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number: sign, whole digits, fraction and exponent.
_NUMBER_TEXT = r"^([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,4}))?\z"


# Follows each payload when it is parsed. No payload can hold it: it is new in every process.
_END = uuid.uuid4().hex


def parsed(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``, the VARIANT of a JSON text; null when the text is null or not one valid
    JSON value.

    The parser stops after the first value, whatever follows. So the text is read as the
    first of two array elements, and counts only if the second one is where it should be."""
    both = df.withColumn("_both", F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(f',"{_END}"]'))))
    alone = F.try_variant_get(F.col("_both"), "$[1]", "string") == _END
    return both.select(*df.columns, F.when(alone, F.variant_get(F.col("_both"), "$[0]", "variant")).alias(out))


def field(v: Column, path: str) -> Column:
    """Sub-variant at ``path``; SQL NULL when the path is missing, a variant null
    when the field is JSON null."""
    return F.variant_get(v, path, "variant")


def field_type(v: Column, path: str) -> Column:
    """Type name of the field (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``BOOLEAN``, ``OBJECT<..>``, ``ARRAY<..>``, ``VOID`` for JSON
    null); null when the field is missing."""
    return F.schema_of_variant(field(v, path))


def _absent(t: Column) -> Column:
    """Missing or JSON null."""
    return t.isNull() | (t == "VOID")


def truncated_number(text: Column) -> Column:
    """BIGINT of a decimal number written with any fraction and exponent, cut off after the
    point; null for other texts and beyond 64 bits."""
    text = F.trim(text)
    sign, whole, fraction, exponent = (F.regexp_extract(text, _NUMBER_TEXT, i) for i in range(1, 5))
    digits = F.concat(whole, fraction)
    # leading zeros don't count towards the size of the number
    zeros = F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))
    point = F.length(whole) + F.coalesce(exponent.try_cast("int"), F.lit(0)) - zeros
    shifted = F.rpad(F.substring(digits, zeros + 1, F.greatest(point, F.lit(0))), F.greatest(point, F.lit(0)), F.lit("0"))
    return (F.when(~F.regexp_like(text, F.lit(_NUMBER_TEXT)), None)
            .when((point <= 0) | (zeros == F.length(digits)), F.lit(0).cast("bigint"))
            .when(point <= 19, F.concat(sign, shifted).try_cast("bigint")))


class Field:
    """How to read one payload field.

    ``extract(v)`` gives the columns read from the parsed variant ``v`` (its type
    name ``t`` and raw readings); ``interpret(cols)`` turns those columns into
    (value, ok), where ok is false when the field is present with a wrong type.
    Keeping the two steps in separate projections keeps the generated code
    small and evaluates each variant access once."""

    def __init__(self, path: str, kind: str, dtype: str | None = None):
        self.path, self.kind, self.dtype = path, kind, dtype

    def extract(self, v: Column) -> dict[str, Column]:
        p = self.path
        cols = {"t": field_type(v, p), "s": F.try_variant_get(v, p, "string")}
        if self.kind in ("int64", "truncated_int64"):
            cols["i"] = F.try_variant_get(v, p, "bigint")
        if self.kind == "decimal":
            cols["d"] = F.try_variant_get(v, p, self.dtype)
        return cols

    def interpret(self, c: dict[str, Column]) -> tuple[Column, Column]:
        t, s = c["t"], c["s"]
        if self.kind == "string":
            return F.when(t == "STRING", s), _absent(t) | (t == "STRING")
        if self.kind == "int64":
            # a JSON integer, or a string of decimal digits with an optional sign,
            # within 64 bits; 74.0 and "12.0" are not integers
            from_text = F.when(F.regexp_like(s, F.lit(_INT_TEXT)), s.try_cast("bigint"))
            val = F.when(t == "BIGINT", c["i"]).when(t == "STRING", from_text)
            return val, _absent(t) | val.isNotNull()
        if self.kind == "decimal":
            # a JSON number or a numeric string that fits the decimal type
            numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "FLOAT")
            val = F.when(numeric, c["d"]).when(t == "STRING", s.try_cast(self.dtype))
            return val, _absent(t) | val.isNotNull()
        if self.kind == "truncated_int64":
            # an integer, or a number or numeric string truncated toward zero;
            # missing is fine (null), JSON null and other types are not
            numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "FLOAT")
            val = F.when(numeric, c["i"]).when(t == "STRING", truncated_number(s))
            return val, t.isNull() | val.isNotNull()
        raise ValueError(self.kind)


def string_field(path: str) -> Field:
    """A string field: any other present type is wrong."""
    return Field(path, "string")


def int64_field(path: str) -> Field:
    """A 64-bit integer field: a JSON integer or a string of decimal digits."""
    return Field(path, "int64")


def decimal_field(path: str, dtype: str = "decimal(38,18)") -> Field:
    """A decimal field: a JSON number or numeric string that fits ``dtype``."""
    return Field(path, "decimal", dtype)


def truncated_int64_field(path: str) -> Field:
    """An integer read from a number or numeric string, truncated toward zero."""
    return Field(path, "truncated_int64")


# --- decoders ---------------------------------------------------------------------
# Each decoder parses the payload once into a variant column, reads each field's
# type and raw value from it in a second projection, and interprets them in a third.

def _staged(df: DataFrame, value: str, fields: dict[str, Field], metric: str,
            extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add one column per field and ``bad``. ``extra`` maps a column name to
    (path, role): role "object" requires the path to be missing or an object
    for the record to be good; role "text" adds the path's string (null when
    missing or not a string) without affecting the bad flag."""
    extra = extra or {}
    payloads = parsed(df, value, "_v")
    v = F.col("_v")
    read = [c.alias(f"_{name}_{k}") for name, f in fields.items() for k, c in f.extract(v).items()]
    read.append(F.schema_of_variant(v).alias("_root_t"))
    for name, (path, role) in extra.items():
        read.append(field_type(v, path).alias(f"_{name}_t"))
        if role == "text":
            read.append(F.try_variant_get(v, path, "string").alias(f"_{name}_s"))
    staged = payloads.select(*df.columns, *read)
    good = F.coalesce(F.col("_root_t").startswith("OBJECT"), F.lit(False))
    outs = []
    for name, f in fields.items():
        cols = {k: F.col(f"_{name}_{k}") for k in f.extract(v)}
        val, ok = f.interpret(cols)
        good = good & ok
        outs.append((name, val))
    for name, (path, role) in extra.items():
        t = F.col(f"_{name}_t")
        if role == "object":
            good = good & (t.isNull() | t.startswith("OBJECT"))
        else:
            outs.append((name, F.when(t == "STRING", F.col(f"_{name}_s"))))
    interpreted = staged.select(*df.columns, *[val.alias(f"_{n}_val") for n, val in outs],
                           good.alias("_good"))
    text_names = {n for n, (_, role) in extra.items() if role == "text"}
    decoded = interpreted.select(
        *df.columns,
        *[(F.col(f"_{n}_val") if n in text_names else F.when(F.col("_good"), F.col(f"_{n}_val"))).alias(n)
          for n, _ in outs],
        (~F.col("_good")).alias("bad"))
    return observed(decoded, metric)


def observed(decoded: DataFrame, metric: str) -> DataFrame:
    """Attach metrics (records decoded, bad records) to a decoded DataFrame;
    they are reported with the query's results (``Observation``) and in
    streaming progress. The metrics node also keeps filters on the decoded
    columns above the decoding: Catalyst would otherwise push such a filter
    down to the scan with the decoding inlined into it, parsing every payload
    again for the filter."""
    name = f"{metric}_{uuid.uuid4().hex[:8]}"
    return decoded.observe(name, F.count(F.lit(1)).alias("records"),
                           F.count_if(F.col("bad")).alias("bad_records"))


TRANSACTION_FIELDS = {
    "creditor": string_field("$.creditor"),
    "amount": int64_field("$.amount"),
    "iso_time": string_field("$.isoTime"),
}


def decode_transactions(df: DataFrame, value: str = "value") -> DataFrame:
    """Add creditor STRING, amount BIGINT, iso_time STRING and bad BOOLEAN
    from a ledger payload.

    A record is bad when the value is null, not a JSON object, or a present
    non-null field has the wrong type. Bad records have null fields. Unknown
    fields are ignored; missing or null fields give null."""
    return _staged(df, value, TRANSACTION_FIELDS, "transactions")


def transaction_json(creditor: Column, amount: Column, iso_time: Column) -> Column:
    """JSON payload of a transaction; null fields are omitted."""
    return F.to_json(F.struct(creditor.alias("creditor"), amount.alias("amount"),
                              iso_time.alias("isoTime")))


def decode_transfers(df: DataFrame, value: str = "value", dtype: str = "decimal(38,18)") -> DataFrame:
    """Add from_account, to_account, amount (``dtype``) and bad from a transfer
    payload. Bad: not a JSON object, from/to present but not strings, or amount
    present but not a number or numeric string that fits ``dtype``."""
    return _staged(df, value, {
        "from_account": string_field("$.from"),
        "to_account": string_field("$.to"),
        "amount": decimal_field("$.amount", dtype),
    }, "transfers")


def decode_posts(df: DataFrame, value: str = "value") -> DataFrame:
    """Add followers BIGINT, bad, and text (the top-level ``text`` string, null
    when missing or not a string) from a post payload.

    followers is user.followers_count; a missing user or field counts as 0.
    Bad: null or non-object value, user null or not an object, or a
    followers_count that is null, a non-numeric string or another type."""
    out = _staged(df, value, {"followers": truncated_int64_field("$.user.followers_count")}, "posts",
                  extra={"user": ("$.user", "object"), "text": ("$.text", "text")})
    return out.withColumn("followers", F.when(~F.col("bad"), F.coalesce(
        F.col("followers"), F.lit(0).cast("bigint"))))
