"""Nested documents: parsing landed JSON text with a declared schema and
flattening maps and arrays.

Maps keyed by player id are declared as ``MapType``; inferring them would
create one struct field per player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Field of the element that closes a text while it is parsed.
END = " end"


def parse_documents(df: DataFrame, col: str, schema: T.StructType, out: str = "doc") -> DataFrame:
    """Add ``out``: the JSON text of ``col`` parsed with ``schema``, null when
    the text is not one JSON object.  A field of another type than declared is
    null; the rest of its document stays.

    Spark's parser stops after the first value and ignores what follows.  So the
    text is read as a list with one more element, which holds the text's own
    hash: only if that is the second and last one is the text exactly one value.
    """
    mark = F.xxhash64(col)
    wrapped = F.concat(F.lit("["), F.col(col), F.lit(f',{{"{END}":'), mark.cast("string"), F.lit("}]"))
    element = T.StructType([*schema.fields, T.StructField(END, T.LongType())])
    read = F.from_json(wrapped, T.ArrayType(element), {"mode": "PERMISSIVE"})
    first, last = F.get("_read", F.lit(0)), F.get("_read", F.lit(1))
    whole = (F.size("_read") == 2) & (last[END] == mark)
    return df.withColumn("_read", read).withColumn(out, F.when(whole, first.dropFields(END))).drop("_read")


def find_documents(df: DataFrame, equals: dict[str, object], fields: dict[str, str]) -> DataFrame:
    """Rows whose dotted paths equal the given values, projected to
    ``{alias: dotted path}``."""
    cond = F.lit(True)
    for path, value in equals.items():
        cond = cond & (F.col(path) == F.lit(value))
    return df.where(cond).select(*[F.col(p).alias(a) for a, p in fields.items()])


def last_entry_wins_map(entries: Column, key_of, value_of) -> Column:
    """``map_from_entries`` of an array, where a repeated key keeps the later
    element (``map_from_entries`` itself rejects repeated keys)."""
    keyed = F.transform(entries, lambda e: F.struct(key_of(e).alias("k"), value_of(e).alias("v")))
    # Keep an element unless the same key appears again later in the array.
    kept = F.filter(keyed, lambda e, i: ~F.exists(
        F.slice(keyed, i + 2, F.greatest(F.size(keyed), F.lit(1))),
        lambda later: later["k"] == e["k"]))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"])))
