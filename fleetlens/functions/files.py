"""Column expressions over exported repository files.

File bodies arrive as base64 text in 60-character lines.  Decoding removes all
white space from the base64 text (never from the file), accepts only strict
RFC 4648 text, and reads the bytes as UTF-8; anything else has no content.
JSON files are read through Spark's VARIANT type, so field types can be tested
(a ``packageManager`` that is a number is not a string) without a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Strict base64: alphabet characters, at most two '=' of padding at the end,
# and a length divisible by four.  A character class is matched in a loop, so
# this stays linear on megabyte bodies (a repeated group would recurse).
BASE64_CHARS = r"^[A-Za-z0-9+/]*={0,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``).

    Referencing a lambda variable several times does not copy the expression
    that produced it, so long bodies are stripped, decoded or hashed once per
    row however often the result is used.
    """
    return F.transform(F.array(value), body)[0]


def body_bytes(content: Column | str, encoding: Column | str = "encoding") -> Column:
    """Decoded bytes of a base64 body; null when bodiless or not valid base64."""
    # Drop the white space of \s (blank, tab, newline, vertical tab, form feed,
    # carriage return) by character mapping, cheaper than a regex on long bodies.
    stripped = F.translate(_col(content), " \t\n\x0b\f\r", "")
    delivered = _col(encoding) != F.lit("none")
    return let(stripped, lambda t: F.when(
        delivered & t.rlike(BASE64_CHARS) & (F.char_length(t) % 4 == 0),
        F.try_to_binary(t, F.lit("base64"))))


def body_text(raw: Column | str) -> Column:
    """Bytes read as UTF-8 text; null when absent or not valid UTF-8."""
    return let(_col(raw).cast("string"), lambda s: F.when(F.call_function("is_valid_utf8", s), s))


def body_status(encoding: Column | str, text: Column | str) -> Column:
    """``ok`` with content, ``missing_body`` when none was delivered, else ``undecodable``."""
    return (F.when(_col(text).isNotNull(), F.lit("ok"))
            .when(_col(encoding) == F.lit("none"), F.lit("missing_body"))
            .otherwise(F.lit("undecodable")))


def git_blob_sha(raw: Column | str) -> Column:
    """Lower-case hex SHA-1 of ``blob <length>\\0<bytes>``, git's object id of a file."""
    def blob_id(body: Column) -> Column:
        header = F.concat(F.lit("blob "), F.octet_length(body).cast("string"), F.lit("\u0000"))
        return F.sha1(F.concat(F.encode(header, "UTF-8"), body))
    return let(_col(raw), blob_id)


def json_doc(text: Column | str) -> Column:
    """Parsed JSON as VARIANT; null for missing or invalid text."""
    return F.try_parse_json(_col(text))


def is_json_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def json_string(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return variant_string(F.try_variant_get(doc, path, "variant"))


def json_members(doc: Column, path: str) -> Column:
    """The object at ``path`` as ``map<string, variant>``; null when not an object."""
    return F.try_variant_get(doc, path, "map<string,variant>")


def variant_string(value: Column) -> Column:
    """A VARIANT as text when it holds a JSON string, else null (value bound once)."""
    return let(value, lambda v: F.when(F.schema_of_variant(v) == F.lit("STRING"),
                                       F.try_variant_get(v, "$", "string")))


def json_object(text: Column | str) -> Column:
    """Parsed JSON text as VARIANT when all of it is one object, else null.

    The parser stops after the first value, so the text is also tried inside an
    array and inside an object: what follows a value would break one of them.
    Of a repeated key the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def parse(whole: Column) -> Column:
        alone = (F.try_parse_json(F.concat(F.lit("["), whole, F.lit("]"))).isNotNull()
                 & F.try_parse_json(F.concat(F.lit('{"v":'), whole, F.lit("}"))).isNotNull())
        return F.when(alone, let(json_doc(whole), lambda d: F.when(is_json_object(d), d)))

    return let(_col(text), parse)
