"""Split one CSV line by RFC 4180: comma separated, double quotes, doubled quote inside quotes.

Runs as an Arrow-batched pandas UDF: Spark's CSV reader binds a whole file to
one schema, while catalogue feed files each carry their own header, so lines
are split first and bound to their file's header afterwards in the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_TYPE = T.StructType([
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("quoted", T.ArrayType(T.BooleanType())),
    T.StructField("balanced", T.BooleanType()),
])


def split_line(line: str | None):
    """(fields, quoted flags, balanced) of one line; ``balanced`` is False on an unclosed quote."""
    if line is None:
        return None
    fields, quoted = [], []
    field, was_quoted, in_quotes, i, n = [], False, False, 0, len(line)
    while i < n:
        ch = line[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and line[i + 1] == '"':
                    field.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                field.append(ch)
        elif ch == ",":
            fields.append("".join(field))
            quoted.append(was_quoted)
            field, was_quoted = [], False
        elif ch == '"' and not field and not was_quoted:
            in_quotes, was_quoted = True, True
        else:
            field.append(ch)
        i += 1
    fields.append("".join(field))
    quoted.append(was_quoted)
    return {"fields": fields, "quoted": quoted, "balanced": not in_quotes}


@F.pandas_udf(SPLIT_TYPE)
def split_csv_line(lines: pd.Series) -> pd.DataFrame:
    parts = [split_line(x) for x in lines]
    return pd.DataFrame({
        "fields": [p["fields"] if p else None for p in parts],
        "quoted": [p["quoted"] if p else None for p in parts],
        "balanced": [p["balanced"] if p else None for p in parts],
    })
