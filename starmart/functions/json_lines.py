"""Strict parsing of one-JSON-object-per-line text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Reject what strict JSON rejects: single-quoted strings and NaN/Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# The field of the element that follows a line, to see that the line ended where it should.
END_MARK = "__end_of_line__"

# The line must start with '{' and end with '}' apart from surrounding whitespace.
OBJECT_SHAPE = r"^\s*\{[\s\S]*\}\s*$"


def parse_json_object(line: Column, fields) -> tuple[Column, Column]:
    """Parse a line holding exactly one JSON object into a struct of STRING fields.

    Returns ``(record, valid)``. Every listed field is read as text: JSON strings with escapes
    decoded, numbers and booleans as written, nested objects as their JSON text; a missing field
    or JSON null is NULL. Other fields are dropped. ``valid`` is false for an empty line, a
    truncated object, a syntax error, or characters after the closing brace, and ``record`` is
    then NULL.

    Spark's JSON reader stops after the first value of a line, so trailing text would go
    unnoticed. The line is therefore read as the first element of a JSON array whose second and
    last element is an end mark. Trailing characters break the array or push the mark away, also
    if they close the array themselves.
    """
    schema = ArrayType(StructType([StructField(name, StringType()) for name in (*fields, END_MARK)]))
    wrapped = F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{END_MARK}":"1"}}]')), schema, STRICT_JSON)
    first = F.get(wrapped, 0)
    valid = F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, 1)[END_MARK] == "1") & first.isNotNull()
                       & line.rlike(OBJECT_SHAPE), F.lit(False))
    return F.when(valid, first.dropFields(END_MARK)), valid
