"""The schema of a document collection, learned from every document.

No document is sampled away, so a field that only one of them has is found, and so is every type
that a field takes. A field's path names its levels with '.', and the elements of an array with '[]'.
Each task reads its documents once and passes on one row for each path.
"""

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowhouse.sources.landing import is_json_object
from rowhouse.workers import ship_by_value

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean"}
SIMPLE = {"boolean": T.BooleanType(), "double": T.DoubleType(), "integer": T.LongType(), "string": T.StringType()}

#: Paths that a task counts before it passes them on.
HELD_PATHS = 50_000


def whole_number(digits: str) -> type:
    """``int`` for numbers within 64 bits, else ``float``."""
    return int if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63 else float


def refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def read_object(text: str) -> dict | None:
    """The JSON object that ``text`` is, with ``int`` or ``float`` in place of numbers; else None."""
    try:
        found = json.loads(text, parse_int=whole_number, parse_float=lambda _: float, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def fields(document: dict) -> dict[str, tuple[set, set]]:
    """For each path, the types there (None for null) and the levels that lead to it (None: an element)."""
    found: dict[str, tuple[set, set]] = {}
    left = [("", (), document)]
    while left:
        path, levels, value = left.pop()
        inner = value.items() if isinstance(value, dict) else ((None, x) for x in value) if isinstance(value, list) else ()
        for name, item in inner:
            if name is None:
                where = f"{path}[]"
            else:
                name = name.encode(errors="replace").decode()
                where = f"{path}.{name}" if levels else name
            kind = None if item is None else "integer" if item is int else "double" if item is float else NAMES[type(item)]
            types, places = found.setdefault(where, (set(), set()))
            types.add(kind)
            places.add((*levels, name))
            if kind in ("object", "array"):
                left.append((where, (*levels, name), item))
    return found


def count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (path, types, places, n_documents, n_null) for the documents of a task."""
    totals: dict[str, list] = {}

    def rows() -> pd.DataFrame:
        found = [(path, sorted(types), [list(p) for p in places], n, nulls) for path, (types, places, n, nulls) in totals.items()]
        totals.clear()
        return pd.DataFrame(found, columns=["path", "types", "places", "n_documents", "n_null"])

    for batch in batches:
        for text in batch["payload"]:
            for path, (types, places) in fields(read_object(text) or {}).items():
                total = totals.setdefault(path, [set(), set(), 0, 0])
                total[0] |= types - {None}
                total[1] |= places
                total[2] += types != {None}
                total[3] += None in types
            if len(totals) > HELD_PATHS:
                yield rows()
    yield rows()


def infer_fields(documents: DataFrame) -> DataFrame:
    """One row for each path in the JSON objects of the column ``payload``; other payloads are ignored
    (``load_documents`` ignores the same ones).

    ``types`` are those of non-null values, ``n_documents`` counts documents with such a value and ``n_null``
    those with a null. ``column_type`` is the type to load the field with: the only one, double for
    integers and doubles, else string. ``places`` holds the levels behind the path, since names can contain dots.
    """
    counted = documents.select("payload").where(is_json_object(F.col("payload"))).mapInPandas(
        count_fields, "path string, types array<string>, places array<array<string>>, n_documents long, n_null long"
    )
    types = F.col("types")
    numbers = F.array(F.lit("double"), F.lit("integer"))
    return (
        counted.groupBy("path")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_null").alias("n_null"),
            F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
        )
        .withColumn("column_type", F.when(F.size(types) == 1, types[0]).when(types == numbers, "double").otherwise("string"))
        .select("path", "types", "column_type", "n_documents", "n_null", "places")
    )


def collection_schema(found: Iterable[T.Row]) -> T.StructType:
    """The schema to load documents with, from the rows of ``infer_fields``."""
    kinds = {tuple(place): row.column_type for row in found for place in row.places}
    below: dict[tuple, list] = {}
    for place in sorted(kinds, key=lambda p: [x or "" for x in p]):
        below.setdefault(place[:-1], []).append(place)

    def struct(place: tuple) -> T.StructType:
        return T.StructType([T.StructField(p[-1], column(p)) for p in below.get(place, []) if p[-1] is not None])

    def column(place: tuple) -> T.DataType:
        if kinds[place] == "array":
            element = (*place, None)
            return T.ArrayType(column(element) if element in kinds else T.StringType())
        # an object that is always empty has no columns
        return SIMPLE.get(kinds[place]) or (struct(place) if struct(place).fields else T.StringType())

    return struct(())


def storable(kind: T.DataType) -> T.DataType:
    """``kind`` with names that tables can hold: none empty, and none equal but for case."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(storable(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    taken, renamed = {f.name.lower() for f in kind.fields}, []
    used: set[str] = set()
    for field in kind.fields:
        name, n = field.name or "_", 1
        while name.lower() in used or (n > 1 and name.lower() in taken):
            n += 1
            name = f"{field.name}_{n}"
        used.add(name.lower())
        renamed.append(T.StructField(name, storable(field.dataType)))
    return T.StructType(renamed)


def load_documents(documents: DataFrame, schema: T.StructType) -> DataFrame:
    """The JSON objects of ``payload`` as the column ``document`` of the given schema, beside the other columns."""
    objects = documents.where(is_json_object(F.col("payload")))
    document = F.from_json("payload", schema).cast(storable(schema)) if schema.fields else F.col("payload")
    return objects.withColumn("document", document).drop("payload")


ship_by_value(__name__)
