"""Simplify JSON strings to fit the limits of Spark's parsers, which reject some valid documents."""

import json
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.orders import holds
from ordermill.sources.shipping import RecordBatches, map_batches

# The parsers allow 1,000 digits per number (integer + fraction + exponent) and 1,000 nesting levels.
_LONG_DIGITS = re.compile("([0-9]{300})[0-9]+")
_DEEP_NESTING_THRESHOLD = 900

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[^"\[\]{}]+|.', re.DOTALL)


def enforce_parser_limits(df: DataFrame, column: str, levels: int) -> DataFrame:
    """Truncate long numbers in oversized JSON and replace nesting beyond ``levels`` with ``[]``.

    Valid JSON stays valid and invalid JSON stays invalid. Normal-sized documents stay in the JVM.
    """
    json_col = F.col(column)
    bracket_counts = (
        F.octet_length(json_col) - F.octet_length(F.replace(json_col, F.lit(b)))
        for b in "[{"
    )
    is_oversized = holds(
        (sum(bracket_counts) > _DEEP_NESTING_THRESHOLD)
        | json_col.rlike(_LONG_DIGITS.pattern)
    )
    oversized = df.where(is_oversized)
    if oversized.isEmpty():
        return df
    simplified = map_batches(
        oversized, partial(_simplify_column, column, levels), df.schema
    )
    return df.where(~is_oversized).union(simplified)


def _simplify_column(column: str, levels: int, batches: RecordBatches) -> RecordBatches:
    for batch in batches:
        simplified = pa.array(
            _simplify_json(text, levels) for text in batch[column].to_pylist()
        )
        yield batch.set_column(batch.schema.get_field_index(column), column, simplified)


def _simplify_json(text: str, levels: int) -> str:
    stack = [[]]
    for token in _TOKEN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token if token[0] == '"' else _LONG_DIGITS.sub(r"\1", token))
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            exceeds_max_depth = len(stack) > levels
            if exceeds_max_depth and not _is_valid_json(value):
                return text
            stack[-1].append("[]" if exceeds_max_depth else value)
    return "".join(map("".join, stack))


def _is_valid_json(text: str) -> bool:
    try:
        # json.loads accepts NaN and Infinity by default; parsing them with int rejects them.
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True
