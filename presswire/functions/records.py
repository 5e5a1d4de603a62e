"""The record format carried on the topic: ``<label>||<headline><body>``.

Encoding and decoding are native expressions, so publishing, scoring and the
archive share them on batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "||"
_DELIMITER_REGEX = "\\|\\|"
# A label is an optional minus sign and 1 to 18 ASCII digits, nothing else.
LABEL_PATTERN = r"\A-?[0-9]{1,18}\z"

# Decode errors, in the order they are checked.
NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
NO_DELIMITER = "no_delimiter"
BAD_LABEL = "bad_label"


def encode_record(label: Column, text: Column) -> Column:
    """``label`` in decimal, two pipes, then the text, every character kept."""
    return F.concat(label.cast("bigint").cast("string"), F.lit(DELIMITER), text)


def compose_text(headline: Column, body: Column, sep: str = "") -> Column:
    """Headline, separator, body; null when either part is null."""
    return F.when(headline.isNull() | body.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(headline, F.lit(sep), body))


def decode_record(value: Column, split_once: bool = True) -> Column:
    """Decode a binary message value into ``struct<label bigint, text string, error string>``.

    Errors are checked in order: null value, invalid UTF-8, no delimiter, then
    a label that is not an integer (its text is still returned).  With
    ``split_once`` (the default) the text is everything after the first
    delimiter; otherwise it is only the piece before a second delimiter, as a
    split at every delimiter keeps.
    """
    as_text = value.cast("string")
    valid = F.is_valid_utf8(as_text)
    has_delim = F.locate(DELIMITER, as_text) > 0
    head = F.substring_index(as_text, DELIMITER, 1)
    if split_once:
        rest = F.substr(as_text, F.locate(DELIMITER, as_text) + F.lit(len(DELIMITER)))
    else:
        rest = F.get(F.split(as_text, _DELIMITER_REGEX), 1)
    good_label = head.rlike(LABEL_PATTERN)
    error = (F.when(value.isNull(), F.lit(NULL_VALUE))
             .when(~valid, F.lit(INVALID_UTF8))
             .when(~has_delim, F.lit(NO_DELIMITER))
             .when(~good_label, F.lit(BAD_LABEL)))
    decodable = value.isNotNull() & valid & has_delim
    label = F.when(decodable & good_label, head.try_cast("bigint"))
    text = F.when(decodable, rest)
    return F.struct(label.alias("label"), text.alias("text"), error.alias("error"))


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """A 64-bit id that depends only on where the message sits on the topic."""
    return F.xxhash64(topic, partition, offset)
