"""JSON parsing and encoding as Spark expressions.

A document is parsed strictly and in one step, the objects of its arrays included. An
odd element (a number or a text among objects) makes Spark give up the whole array, so
only then the elements are parsed one by one, and the odd one gives a row of NULL fields
instead of taking its neighbours with it. Inside an object a field of the wrong type
becomes NULL on its own (``spark.sql.json.enablePartialResults``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: StructType) -> Column:
    """Parse one JSON object into ``schema``; NULL unless ``text`` is exactly one well-formed object.

    The text is parsed as the first of two elements of an array, because a parser
    that expects an object stops at its end and accepts whatever follows. If
    anything follows, the second element is not reached or not the second.
    """
    return _once(_bracketed(text), lambda pair: _first_of_two(pair, schema))


def _bracketed(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(", {}]"))


def _first_of_two(pair: Column, schema: StructType) -> Column:
    return _once(F.from_json(pair, ArrayType(schema), STRICT), lambda found: F.when(F.size(found) == 2, F.get(found, F.lit(0))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_listing(text: Column, path: str, element: StructType, *others: StructField) -> Column:
    """Parse a JSON object that lists objects under ``path`` (such as ``data.stations``).

    Gives a struct of ``items``, the array of ``element`` structs (NULL if there is no array), and
    the ``others``, fields of the object itself; NULL unless ``text`` is one well-formed object.
    """

    def schema(kind: DataType) -> StructType:
        outer, _, inner = path.partition(".")
        field = StructField(outer, StructType([StructField(inner, kind)]) if inner else kind)
        return StructType([field, *others])

    def items(document: Column) -> Column:
        for name in path.split("."):
            document = document[name]
        return document

    def one_by_one(pair: Column) -> Column:
        listed = items(_first_of_two(pair, schema(ArrayType(VariantType()))))
        return F.transform(listed, lambda one: F.from_json(F.to_json(one), element, STRICT))

    def result(pair: Column) -> Column:
        def columns(document: Column) -> Column:
            # The second step runs only if the first gave no array.
            listed = F.coalesce(items(document), one_by_one(pair)).alias("items")
            return F.when(document.isNotNull(), F.struct(listed, *[document[field.name].alias(field.name) for field in others]))

        return _once(_first_of_two(pair, schema(ArrayType(element))), columns)

    return _once(_bracketed(text), result)


def utf8_text(raw: Column) -> Column:
    """Binary to text, NULL unless the bytes are valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def encode_json(struct: Column) -> Column:
    """A struct as UTF-8 JSON bytes; NULL fields are left out."""
    return F.encode(F.to_json(struct), "UTF-8")


def explode_array(array: Column, names: tuple[str, str] = ("pos", "e")) -> tuple[Column, Column]:
    """``posexplode`` that does not parse the JSON twice.

    Returns the generator and a filter on the position. A plain ``posexplode``
    makes Catalyst infer ``size(array) > 0`` and push it below the projection,
    which copies ``from_json`` into the filter and parses every document twice.
    The outer form has no inferred filter; dropping its NULL-position rows
    gives the same rows.
    """
    pos, element = names
    return F.posexplode_outer(array).alias(pos, element), F.col(pos).isNotNull()


def parse_once(*columns: Column) -> Column:
    """Emit ``columns`` (aliased, typically a parsed document) through a one-row generator.

    A filter on a parsed document would otherwise be pushed below the
    projection that parses it, with the parse copied into the filter, so each
    document would be parsed twice. Filters on generator output stay above it.
    Use as ``df.select(keys..., parse_once(...))``.
    """
    return F.inline(F.array(F.struct(*columns)))
