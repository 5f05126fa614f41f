"""Ingestion operators: validate raw feed lines, classify them and extract typed posts.

Every line is parsed once.  The parse happens inside a one-row generator so that filters
on derived fields cannot be pushed beneath it and re-evaluate the parse; all later fields
are cheap navigations of the parsed VARIANT.

Line kinds, in the order they are decided:

* ``invalid_json`` - not exactly one JSON value (see :mod:`cohort_text.functions.json_lines`)
* ``not_object``   - valid JSON, but a scalar or an array
* ``control``      - an object with neither a top-level ``text`` nor ``id_str`` key
  (limit, delete, warning and withheld notices)
* ``missing_fields`` - looks like a post, but ``text`` is not a string, or ``user`` /
  ``user.id_str`` is missing or not a string
* ``post``         - everything else: a usable post owned by ``user.id_str``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_text.functions import json_lines as J

def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``valid`` (bool), ``doc`` (VARIANT of the line, NULL when invalid) and
    ``lenient`` (the line needed the NaN / Infinity path) to a table of raw lines."""
    J.enable_json_rules(lines.sparkSession)
    first = lines.select(
        "*", F.inline(F.array(F.struct(J.strict_wrapped(F.col("value")).alias("_w1")))))
    strict_ok = J.wrapped_is_valid(F.col("_w1"))
    second = first.select(
        *[c for c in lines.columns],
        F.inline(F.array(F.struct(
            strict_ok.alias("_strict"),
            F.when(strict_ok, F.col("_w1"))
             .otherwise(J.lenient_wrapped(F.col("value"))).alias("_w"),
        ))),
    )
    valid = J.wrapped_is_valid(F.col("_w"))
    return second.select(
        *[c for c in lines.columns],
        valid.alias("valid"),
        F.when(valid, F.variant_get(F.col("_w"), "$[0]", "variant")).alias("doc"),
        (valid & ~F.col("_strict")).alias("lenient"),
    )


def _text_field(doc: Column, lenient: Column, path: str) -> Column:
    """A string field, with NaN / Infinity stand-ins mapped back on lenient lines."""
    value = J.string_at(doc, path)
    return F.when(lenient, J.restore_tokens(value)).otherwise(value)


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for posts), ``kind`` and the post fields to parsed lines.

    Added columns: ``is_post``, ``reason``, ``kind``, ``user_id``, ``text``, ``post_id``.
    The typed reads of the VARIANT happen once, in a one-row generator; the flags built
    from them are cheap null tests, so a filter on ``is_post`` pushed below them costs
    nothing extra.
    """
    doc, lenient = F.col("doc"), F.col("lenient")
    fields = parsed.select(
        "*",
        F.inline(F.array(F.struct(
            F.coalesce(J.is_object(doc), F.lit(False)).alias("_is_obj"),
            (J.has_key(doc, "$.text") | J.has_key(doc, "$.id_str")).alias("_looks"),
            _text_field(doc, lenient, "$.user.id_str").alias("_user_id"),
            _text_field(doc, lenient, "$.text").alias("_text"),
            _text_field(doc, lenient, "$.id_str").alias("_post_id"),
            J.has_key(doc, "$.limit").alias("_limit"),
            J.has_key(doc, "$.delete").alias("_delete"),
        ))))
    is_post = (F.col("valid") & F.col("_is_obj") & F.coalesce(F.col("_looks"), F.lit(False))
               & F.col("_user_id").isNotNull() & F.col("_text").isNotNull())
    reason = (F.when(~F.col("valid"), "invalid_json")
              .when(~F.col("_is_obj"), "not_object")
              .when(~F.coalesce(F.col("_looks"), F.lit(False)), "control")
              .when(~is_post, "missing_fields"))
    kind = (F.when(is_post, "post")
            .when(~F.col("valid"), "invalid_json")
            .when(~F.col("_is_obj"), "not_object")
            .when(~F.coalesce(F.col("_looks"), F.lit(False)),
                  F.when(F.col("_limit"), "limit").when(F.col("_delete"), "delete")
                  .otherwise("other_control"))
            .otherwise("missing_fields"))
    return fields.select(
        *parsed.columns,
        is_post.alias("is_post"),
        reason.alias("reason"),
        kind.alias("kind"),
        F.when(is_post, F.col("_user_id")).alias("user_id"),
        F.when(is_post, F.col("_text")).alias("text"),
        F.when(is_post, F.col("_post_id")).alias("post_id"),
    )


def valid_json_lines(lines: DataFrame) -> DataFrame:
    """Lines whose whole value is exactly one JSON value; fields unchanged."""
    return parse_lines(lines).filter("valid").select(*lines.columns)


def post_messages(lines: DataFrame) -> DataFrame:
    """Valid lines holding an object with a top-level ``text`` or ``id_str`` key."""
    parsed = parse_lines(lines)
    doc = F.col("doc")
    keep = (F.col("valid") & F.coalesce(J.is_object(doc), F.lit(False))
            & (J.has_key(doc, "$.text") | J.has_key(doc, "$.id_str")))
    return parsed.filter(keep).select(*lines.columns)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind, rejection reason and post fields (see :func:`classify`)."""
    return classify(parse_lines(lines))


def extract_posts(lines: DataFrame) -> DataFrame:
    """One row per post line: (source_file, line_no, user_id, text), repeats kept."""
    return (classified_lines(lines).filter("is_post")
            .select("source_file", "line_no", "user_id", "text"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a usable post, with the first reason that applies."""
    return (classified_lines(lines).filter(~F.col("is_post"))
            .select("source_file", "line_no", "value", "reason"))


def line_kind_counts(lines: DataFrame) -> DataFrame:
    """Number of lines of each kind: post, limit, delete, other_control and the failures."""
    return classified_lines(lines).groupBy("kind").agg(F.count(F.lit(1)).alias("n_lines"))


def record_count(lines: DataFrame) -> DataFrame:
    """Number of raw lines, broken and repeated ones included."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


# Weekday and month names of the feed's creation stamps, e.g. 'Mon Feb 01 07:12:45 +0000 2016'.
_CREATED_AT_FORM = (r"^(?i:Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
                    r"(?i:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$")


def parse_created_at(stamp: Column) -> Column:
    """Instant of a 'Mon Feb 01 07:12:45 +0000 2016' stamp with its offset applied;
    NULL when the stamp is missing or not in that form."""
    rest = F.substring(stamp, 5, 1 << 20)
    parsed = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(stamp.rlike(_CREATED_AT_FORM), parsed)


def post_details(classified: DataFrame) -> DataFrame:
    """Posts of a classified line table with their typed details.

    Adds ``created_at`` (TIMESTAMP), ``user_lang``, ``screen_name``, ``name`` (strings or
    NULL), ``is_retweet`` (``retweeted_status`` is an object), ``original_id`` and
    ``original_author_id`` (``id_str`` of the retweeted post and of its author, when strings),
    ``original_author_name`` (its ``screen_name``), ``original_created_at``, and ``reply_to_id`` and
    ``reply_to_user_id``, the post and the account that the post answers.
    """
    return line_details(classified.filter("is_post"))


def line_details(classified: DataFrame) -> DataFrame:
    """Every line of a classified table with the post details of :func:`post_details`
    (meaningful on post lines)."""
    doc, lenient = F.col("doc"), F.col("lenient")
    posts = classified
    return posts.select(
        "*",
        parse_created_at(_text_field(doc, lenient, "$.created_at")).alias("created_at"),
        _text_field(doc, lenient, "$.user.lang").alias("user_lang"),
        _text_field(doc, lenient, "$.user.screen_name").alias("screen_name"),
        _text_field(doc, lenient, "$.user.name").alias("name"),
        F.coalesce(J.is_object(doc, "$.retweeted_status"), F.lit(False)).alias("is_retweet"),
        _text_field(doc, lenient, "$.retweeted_status.id_str").alias("original_id"),
        _text_field(doc, lenient, "$.retweeted_status.user.id_str").alias("original_author_id"),
        _text_field(doc, lenient, "$.retweeted_status.user.screen_name").alias("original_author_name"),
        parse_created_at(_text_field(doc, lenient, "$.retweeted_status.created_at")).alias("original_created_at"),
        _text_field(doc, lenient, "$.in_reply_to_status_id_str").alias("reply_to_id"),
        _text_field(doc, lenient, "$.in_reply_to_user_id_str").alias("reply_to_user_id"),
    )


def limit_notices(classified: DataFrame) -> DataFrame:
    """Valid lines whose object holds a ``limit`` object, with ``track`` when an integer."""
    doc = F.col("doc")
    notices = classified.filter(F.col("valid") & F.coalesce(J.is_object(doc), F.lit(False))
                                & F.coalesce(J.is_object(doc, "$.limit"), F.lit(False)))
    return notices.select("*", J.integer_at(doc, "$.limit.track").alias("track"))


# A line can only hold a top-level "delete" key if its text spells the word, either
# literally or with some of its letters written as \u00XX escapes (d, e, l, t).
_MAY_NAME_DELETE = r"\\u00(?i:64|65|6c|74)"


def may_hold_delete(value: Column) -> Column:
    """Cheap superset test for delete notices, applied before any parsing."""
    return value.contains("delete") | value.rlike(_MAY_NAME_DELETE)


def deleted_post_ids(lines: DataFrame) -> DataFrame:
    """Distinct post ids named by delete notices (``delete.status.id_str`` strings).

    Only lines that can hold a ``delete`` key at all are parsed, so this pass costs a
    substring scan of the raw lines plus a parse of a small share of them.
    """
    candidates = parse_lines(lines.filter(may_hold_delete(F.col("value"))))
    doc, lenient = F.col("doc"), F.col("lenient")
    ids = _text_field(doc, lenient, "$.delete.status.id_str")
    return (candidates.filter(F.col("valid") & F.coalesce(J.is_object(doc), F.lit(False)))
            .select(ids.alias("post_id")).filter(F.col("post_id").isNotNull()).distinct())
