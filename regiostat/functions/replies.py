"""Column functions over stored language-model replies: the answer text, the
code fence around it, and its lenient parse into a report and segment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The reply envelope: a success flag and the three places the answer text can sit.
REPLY_SCHEMA = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("result", T.StructType([
        T.StructField("choices", T.ArrayType(T.StructType([
            T.StructField("message", T.StructType([T.StructField("content", T.StringType())]))]))),
        T.StructField("response", T.StringType()),
        T.StructField("text", T.StringType()),
    ])),
])

LABEL_TYPE = T.StructType([T.StructField("label_name", T.StringType()),
                           T.StructField("description", T.StringType())])
LABELS_TYPE = T.MapType(T.StringType(), LABEL_TYPE)
# Control characters other than tab, line feed and carriage return.
_BAD_CONTROL = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f]"
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_LENIENT = {"allowUnquotedControlChars": "true"}


def is_one_json_object(text) -> Column:
    """True when a text is one JSON object and nothing else; never for null.

    Inside brackets, whatever follows the object either breaks the array or
    adds to it, unless it closes the bracket and opens another. Such a text
    breaks the object that holds it as its only value.
    """
    t = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    values = F.from_json(F.concat(F.lit("["), t, F.lit("]")), T.ArrayType(T.StringType()), _LENIENT)
    fields = F.from_json(F.concat(F.lit('{"value":'), t, F.lit("}")), "value string", _LENIENT)
    return t.startswith("{") & t.endswith("}") & F.coalesce((F.size(values) == 1) & fields["value"].isNotNull(), F.lit(False))


def parse_envelope(body) -> Column:
    """The reply body parsed with the envelope schema (null when it is no single JSON object)."""
    return F.when(is_one_json_object(body), F.from_json(_col(body), REPLY_SCHEMA))


def reply_ok(envelope) -> Column:
    """True when the body parsed and its success field is JSON true."""
    return F.coalesce(_col(envelope)["success"], F.lit(False))


# Where the answer text can sit in the reply, in the order it is looked for.
TEXT_PATHS = ["$.result.choices[0].message.content", "$.result.response", "$.result.text"]


def _is_json_string(body: str, path: str) -> Column:
    # The parsed value's own JSON type; a body the variant parser rejects
    # (for example one with a repeated key) keeps the envelope's reading.
    kind = F.expr(f"schema_of_variant(variant_get(try_parse_json({body}), '{path}'))")
    return F.coalesce(kind == F.lit("STRING"), F.expr(f"try_parse_json({body}) IS NULL"))


def reply_text(envelope, body: str = "body") -> Column:
    """First non-empty string of choices[0].message.content, response and text, when ok.

    A number or object in one of those places is not answer text.
    """
    env = _col(envelope)
    res = env["result"]
    values = [F.get(res["choices"], 0)["message"]["content"], res["response"], res["text"]]
    text = F.coalesce(*[F.when(_is_json_string(body, p), F.nullif(v, F.lit("")))
                        for v, p in zip(values, TEXT_PATHS)])
    return F.when(reply_ok(env), text)


def strip_code_fence(text) -> Column:
    """Trim white space; if the text opens with ``` drop the fence lines.

    The opening line is three backticks, optionally followed by 'json', with
    its line break; the closing fence is a final line break and three
    backticks at the very end.
    """
    t = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    fenced = F.regexp_replace(F.regexp_replace(t, r"\A```(json)?\r?\n", ""), r"\r?\n```\z", "")
    return F.when(t.startswith("```"), fenced).otherwise(t)


def parse_answer(clean_text) -> Column:
    """The answer's ``report`` and ``labels``, each read by its own type.

    Raw tabs and line breaks inside strings are accepted. A report that is no
    string and labels that are no object are null; a label that is no object
    has neither name nor description.
    """
    fields = F.from_json(_col(clean_text), "report string, labels string", _LENIENT)
    plain = F.translate(_col(clean_text), "\t\r\n", "   ")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(plain), "$.report", "variant"))
    labels = F.from_json(fields["labels"], T.MapType(T.StringType(), T.StringType()), _LENIENT)
    return F.struct(
        F.when(F.coalesce(kind == "STRING", F.lit(True)), fields["report"]).alias("report"),
        F.transform_values(labels, lambda _, label: F.from_json(label, LABEL_TYPE, _LENIENT)).alias("labels"))


def is_json_object(clean_text, parsed) -> Column:
    """True when the text is one JSON object, without control characters that are no white space."""
    return is_one_json_object(clean_text) & ~_col(clean_text).rlike(_BAD_CONTROL)


def last_wins(labels) -> Column:
    """The labels map with each repeated key keeping its last value."""
    entries = F.map_entries(_col(labels))
    kept = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
        lambda other: other["key"] == e["key"]))
    return F.map_from_entries(kept)


def empty_labels() -> Column:
    return F.map_from_entries(F.array().cast(T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", LABEL_TYPE)]))))


def unescape_newlines(text) -> Column:
    """Every backslash followed by 'n' becomes a line break; null becomes ''."""
    return F.replace(F.coalesce(_col(text), F.lit("")), F.lit("\\n"), F.lit("\n"))


def label_number(key) -> Column:
    """A label key read as an integer (optional sign, spaces at the ends), else null."""
    k = _col(key)
    return F.when(k.rlike(r"(?U)^\s*[+-]?[0-9]+\s*$"),
                  F.regexp_replace(k, r"(?U)\s", "").try_cast("int"))
