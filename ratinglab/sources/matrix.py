"""Headerless numeric CSV lines to numeric rows, and pairing feature rows with label rows.

A file holds one record per non-blank line; blank means empty after removing spaces, tabs and
carriage returns. Fields are the pieces between commas, trimmed of spaces and tabs. A record
with more fields than the width is ``too_many_fields``; one with a field that is not a decimal
number (optional sign, digits, optional point and fraction, optional exponent) is ``bad_number``.
Short records are padded with 0.0 to the width. Records are numbered by their position among the
file's non-blank lines, computed with a distributed sort rather than a single-task window.

Feature and label files pair by that ordinal, never by storage order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.ranking import position_within

FEATURE_WIDTH = 59
LABEL_WIDTH = 1
DECIMAL_REGEX = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
FIELD_PADDING_REGEX = "^[ \t]+|[ \t]+\\z"
TOO_MANY_FIELDS = "too_many_fields"
BAD_NUMBER = "bad_number"
SPLITS = ("train", "test")


def default_widths() -> dict[str, int]:
    widths = {}
    for split in SPLITS:
        widths[f"features_{split}"] = FEATURE_WIDTH
        widths[f"labels_{split}"] = LABEL_WIDTH
    return widths


class MalformedLinesError(ValueError):
    pass


def _width_column(widths: dict[str, int]) -> F.Column:
    expr = None
    for name, width in widths.items():
        expr = (F.when(F.col("file") == name, F.lit(width)) if expr is None
                else expr.when(F.col("file") == name, F.lit(width)))
    return expr


def scan_matrix(lines: DataFrame, widths: dict[str, int] | None = None, strict: bool = False) -> DataFrame:
    """(file, ordinal, line_id, values, error) for every non-blank line of the known files.

    ``strict=True`` raises ``MalformedLinesError`` when any line has an error.
    """
    widths = widths or default_widths()
    known = lines.where(F.col("file").isin(list(widths)))
    nonblank = known.where(F.regexp_replace("line", "[ \t\r]", "") != "")
    fields = F.transform(F.split("line", ",", -1), lambda x: F.regexp_replace(x, FIELD_PADDING_REGEX, ""))
    parsed = nonblank.select("file", "line_no", "line_id", fields.alias("_fields"),
                             _width_column(widths).alias("_width"))
    n_fields = F.size("_fields")
    all_numbers = F.forall("_fields", lambda x: x.rlike(DECIMAL_REGEX))
    error = (F.when(n_fields > F.col("_width"), F.lit(TOO_MANY_FIELDS))
             .when(~all_numbers, F.lit(BAD_NUMBER)))
    padded = F.concat(F.transform("_fields", lambda x: x.try_cast("double")),
                      F.array_repeat(F.lit(0.0), F.greatest(F.col("_width") - n_fields, F.lit(0))))
    checked = parsed.select("file", "line_no", "line_id", error.alias("error"), padded.alias("_values"))
    numbered = position_within(checked, ["file"], [F.col("line_no"), F.col("line_id")], "ordinal")
    out = numbered.select("file", F.col("ordinal").cast("long").alias("ordinal"), "line_id",
                          F.when(F.col("error").isNull(), F.col("_values")).alias("values"), "error")
    if strict:
        bad = out.where(F.col("error").isNotNull()).limit(5).collect()
        if bad:
            raise MalformedLinesError(f"malformed lines, first: {[(r.file, r.ordinal, r.error) for r in bad]}")
    return out


def pair_features_labels(parsed: DataFrame, splits=SPLITS) -> DataFrame:
    """(split, example_id, features, label): feature record k of a split with label record k.

    Ordinals present in one file only, or with an error on either side, give no row.
    """
    ok = parsed.where(F.col("error").isNull())
    split_of = F.regexp_extract("file", "^(features|labels)_(.*)$", 2)
    feats = ok.where(F.col("file").startswith("features_")).select(
        split_of.alias("split"), F.col("ordinal").alias("example_id"), F.col("values").alias("features"))
    labels = ok.where(F.col("file").startswith("labels_")).select(
        split_of.alias("split"), F.col("ordinal").alias("example_id"), F.col("values")[0].alias("label"))
    paired = feats.join(labels, ["split", "example_id"], "inner")
    return paired.where(F.col("split").isin(list(splits))).select("split", "example_id", "features", "label")
