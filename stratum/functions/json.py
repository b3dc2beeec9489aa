"""Sum of the amounts in a JSON object of id-to-amount pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_total(column: str | Column) -> Column:
    """Total of the values of a JSON object such as ``{"1001": 301.27, "1002": 433.21}``.

    The text is parsed as a map of doubles, in an array before an object named by the text's
    hash; only if that one comes second does the text hold one object and nothing after it.  A NULL or malformed text, or a value that is not a JSON number
    (``"NaN"`` included), makes the parse NULL and so the total NULL; a JSON ``null``
    value also makes the sum NULL.  An empty object totals 0.  Keys are not
    checked.  Parsing and summing stay in the JVM (``from_json`` and a higher-order
    ``aggregate``), so no Python runs per row.
    """
    text = F.col(column) if isinstance(column, str) else column
    end = F.xxhash64(text).cast("string")
    both = F.concat(F.lit("["), text, F.lit(',{"'), end, F.lit('":0}]'))
    objects = F.from_json(both, "array<map<string,double>>", {"allowNonNumericNumbers": "false"})
    whole = (F.size(objects) == 2) & F.map_contains_key(F.get(objects, F.lit(1)), end)
    amounts = F.map_values(F.when(whole, F.get(objects, F.lit(0))))
    return F.aggregate(amounts, F.lit(0.0), lambda acc, v: acc + v)
