"""Parsing JSON text columns under a declared schema, with malformed rows set aside."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

CORRUPT = "corrupt_record"
#: Name of the field that holds the hash of a text while it is parsed.
SEAL = "__seal"


def _text_fields(schema: StructType, parent: str = "$") -> Iterator[tuple[str, str]]:
    """Names and JSON paths of all text fields, those of nested objects included."""
    for declared in schema.fields:
        path = f"{parent}['{declared.name}']"
        if isinstance(declared.dataType, StructType):
            yield from _text_fields(declared.dataType, path)
        elif isinstance(declared.dataType, StringType):
            yield declared.name, path


def _texts_fit(text: Column, schema: StructType) -> Column:
    """Whether every declared text field that is present holds a text or null.

    Few bodies look as if one did not, by a quick search for such a name
    before another kind of value or for a name with escapes. Only those are
    taken apart.
    """
    fields = list(_text_fields(schema))
    names = "|".join(re.escape(name) for name, _ in fields)
    doubtful = text.rlike(rf'"(?:{names})"\s*:\s*(?!null\b)[^"\s]|\\u[^"]*"\s*:')
    parsed = F.try_parse_json(text)
    kinds = [F.coalesce(F.schema_of_variant(F.variant_get(parsed, path, "variant")).isin("STRING", "VOID"), F.lit(True)) for _, path in fields]
    return F.when(doubtful, parsed.isNotNull() & reduce(and_, kinds, F.lit(True))).otherwise(F.lit(True))


def parse_json_column(df: DataFrame, text_col: str, schema: StructType, out: str = "parsed") -> DataFrame:
    """Add ``out`` (the parsed struct) and ``corrupt_record`` to ``df``.

    A text is malformed when it is not one complete JSON object (any text after
    the object included) or when a present field's JSON type does not fit its
    declared type (a quoted number for an int, a number for a text). Then every
    parsed field is null and ``corrupt_record`` holds the text; otherwise
    ``corrupt_record`` is null. A missing field is simply null. Parsing runs in
    the JVM, once for all but a few texts.
    """
    text = F.col(text_col)
    # The text is parsed as the first of two list members, the second one made of the text's own hash. Whatever
    # follows the object then breaks the list, closes it early or pushes the hash out of the second place.
    member = StructType([*schema.fields, StructField(SEAL, LongType())])
    wrapper = StructType([StructField("members", ArrayType(member)), StructField(CORRUPT, StringType())])
    sealed = F.concat(F.lit('{"members":['), text, F.lit(f',{{"{SEAL}":'), F.xxhash64(text).cast("string"), F.lit("}]}"))
    parsed = F.from_json(sealed, wrapper, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    staged = df.withColumn("__j", parsed)
    members = F.col("__j.members")
    whole = (F.size(members) == 2) & (F.get(members, F.lit(1))[SEAL] == F.xxhash64(text)) & F.get(members, F.lit(0)).isNotNull()
    sound = F.coalesce(F.col(f"__j.{CORRUPT}").isNull() & whole, F.lit(False)) & F.coalesce(_texts_fit(text, schema), F.lit(False))
    fields = [F.get(members, F.lit(0))[f.name].alias(f.name) for f in schema.fields]
    return staged.withColumn(out, F.when(sound, F.struct(*fields))).withColumn(CORRUPT, F.when(~sound, text)).drop("__j")


def field(struct_col: str, name: str) -> Column:
    return F.col(f"{struct_col}.{name}")


def json_object(columns: list[str]) -> Column:
    """A row as the text of one JSON object with a field for each of ``columns`` that isn't null.

    Numbers read back as the same values (NaN and infinities are texts), and
    times without a zone keep every microsecond.
    """
    return F.to_json(F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
