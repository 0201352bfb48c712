"""JSON decoding and encoding of topic values, as column expressions.

Values are parsed once into Spark's VARIANT type, which keeps JSON types:
a quoted ``"42"`` stays a string and a bare ``42`` stays a number, so type
checks are exact and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire names of the ad-click record, in ascending order.
CLICK_KEYS = ("advertiseId", "clickTime", "clickUserCity", "clickUserId", "clickUserProvince")
CLICK_STRING_KEYS = ("advertiseId", "clickUserId", "clickUserProvince", "clickUserCity")

# Declared records decoded from the topics; names and types are fixed before any data is read.
CLICK_SCHEMA = T.StructType([
    T.StructField("aid", T.StringType()), T.StructField("click_ms", T.LongType()),
    T.StructField("uid", T.StringType()), T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("reason", T.StringType()),
])
PAGE_EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("page_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("is_object", T.BooleanType()),
])

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DIGITS = r"^-?[0-9]+\z"  # ``$`` would also match before a final line break


def parse_object(value: Column) -> Column:
    """VARIANT of ``value`` when it is a JSON object and nothing else, else null.

    The parser stops after the first value. If the only closing brace ends the
    text, nothing can follow the object. Otherwise the text must also parse as
    the one element of an array and as the one member of an object, which text
    after the object's end cannot do both.
    """
    wrapped = (F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull()
               & F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull())
    return F.when(value.rlike(r"^\s*\{[^}]*\}\s*\z") | (value.rlike(r"^\s*\{") & wrapped), F.try_parse_json(value))


def field(obj: Column, key: str) -> Column:
    """The VARIANT under ``key``; SQL null when absent."""
    return F.variant_get(obj, f"$.{key}", "variant")


def json_type(item: Column) -> Column:
    """Type name of a VARIANT: STRING, BIGINT, DECIMAL(..), VOID for JSON null, ..."""
    return F.schema_of_variant(item)


def is_blank(item: Column) -> Column:
    """Absent, JSON null, or the empty string."""
    return (item.isNull() | F.is_variant_null(item)
            | ((json_type(item) == "STRING") & (F.variant_get(item, "$", "string") == "")))


def as_string(item: Column) -> Column:
    """The text of a JSON string, null for any other type."""
    return F.when(json_type(item) == "STRING", F.variant_get(item, "$", "string"))


def as_integer(item: Column) -> Column:
    """A bare integer, or a string of decimal digits, as BIGINT; else null."""
    kind = json_type(item)
    text = F.variant_get(item, "$", "string")
    return (F.when(kind.isin(*INTEGER_TYPES), F.variant_get(item, "$", "bigint"))
             .when((kind == "STRING") & text.rlike(DIGITS), text.try_cast("bigint")))


def with_click(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded ad-click fields and a validity reason to ``df``.

    Adds ``aid``, ``click_ms``, ``uid``, ``province``, ``city`` and ``reason``,
    which is null for a valid click or the first that applies of
    ``null_value``, ``malformed``, ``missing_field`` and ``bad_type``. Strings
    are returned exactly as sent. The value is parsed once and each field is
    read once: parse, fields, field types and texts, and the record are four
    projections, and the record leaves through a one-row generator, so no
    expression is evaluated twice whatever filters follow.
    """
    base = list(df.columns)
    keys = {k: f"_j_{k}" for k in CLICK_KEYS}
    d = df.select(*base, parse_object(F.col(value)).alias("_j_obj"))
    d = d.select(*base, "_j_obj", *[field(F.col("_j_obj"), k).alias(c) for k, c in keys.items()])
    d = d.select(*base, "_j_obj",
                 *[json_type(F.col(c)).alias(f"{c}_t") for c in keys.values()],
                 *[F.variant_get(F.col(c), "$", "string").alias(f"{c}_s") for c in keys.values()],
                 *[F.col(c).isNull().alias(f"{c}_absent") for c in keys.values()])
    kind = {k: F.col(f"{c}_t") for k, c in keys.items()}
    text = {k: F.col(f"{c}_s") for k, c in keys.items()}
    missing = F.lit(False)
    for k, c in keys.items():
        missing = missing | F.col(f"{c}_absent") | (kind[k] == "VOID") | ((kind[k] == "STRING") & (text[k] == ""))
    ct_kind, ct_text = kind["clickTime"], text["clickTime"]
    click_ms = (F.when(ct_kind.isin(*INTEGER_TYPES), ct_text.try_cast("bigint"))
                 .when((ct_kind == "STRING") & ct_text.rlike(DIGITS), ct_text.try_cast("bigint")))
    bad = click_ms.isNull()
    for k in CLICK_STRING_KEYS:
        bad = bad | (kind[k] != "STRING")
    reason = (F.when(F.col(value).isNull(), F.lit("null_value"))
               .when(F.col("_j_obj").isNull(), F.lit("malformed"))
               .when(missing, F.lit("missing_field"))
               .when(bad, F.lit("bad_type")))
    names = {"advertiseId": "aid", "clickUserId": "uid", "clickUserProvince": "province", "clickUserCity": "city"}
    decoded = {out: F.when(kind[k] == "STRING", text[k]) for k, out in names.items()}
    decoded |= {"click_ms": click_ms, "reason": reason}
    kept = [c for c in base if c not in decoded]
    record = F.struct(*[decoded[f.name].cast(f.dataType).alias(f.name) for f in CLICK_SCHEMA.fields])
    # A one-row generator: filters on the decoded fields stay above it and are
    # never pushed into the projections, which would inline the parse per reference.
    return d.select(*kept, F.inline(F.array(record)))


def with_page_event(df: DataFrame, value: str = "value") -> DataFrame:
    """Add decoded page-event fields: ``user_id``, ``page_id`` (integers given bare or
    as quoted digits, leading zeros allowed), ``status`` (a string as given) and
    ``is_object`` (false when the value is not a JSON object)."""
    d = df.withColumn("_j_obj", parse_object(F.col(value)))
    d = d.withColumns({f"_j_{k}": field(F.col("_j_obj"), k) for k in ("user_id", "page_id", "status")})
    decoded = {
        "user_id": as_integer(F.col("_j_user_id")),
        "page_id": as_integer(F.col("_j_page_id")),
        "status": as_string(F.col("_j_status")),
        "is_object": F.col("_j_obj").isNotNull(),
    }
    record = F.struct(*[decoded[f.name].cast(f.dataType).alias(f.name) for f in PAGE_EVENT_SCHEMA.fields])
    kept = [c for c in df.columns if c not in decoded]
    return d.select(*kept, F.inline(F.array(record)))


def encode_click(aid: Column, click_ms: Column, city: Column, uid: Column, province: Column) -> Column:
    """Compact JSON of a click: the five wire keys in ascending order, clickTime bare.

    ``to_json`` writes no white space, keeps non-ASCII characters as UTF-8 and
    escapes quotes, backslashes and control characters.
    """
    return F.to_json(F.struct(
        aid.alias("advertiseId"),
        click_ms.alias("clickTime"),
        city.alias("clickUserCity"),
        uid.alias("clickUserId"),
        province.alias("clickUserProvince"),
    ))
