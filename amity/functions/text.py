"""Text column expressions: whitespace stripping, padding and Python-style rendering.

Every function returns a JVM-side ``Column`` so the work stays inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnLike) -> Column:
    """Remove white space from both ends, Unicode spaces and tabs included.

    ``trim`` only removes the ASCII space, so a tab or a no-break space would
    survive it; the Unicode character class covers all of them.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def split_literal(c: ColumnLike, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces (``''`` gives ``['']``)."""
    import re
    return F.split(_col(c), re.escape(sep), -1)


def ljust(c: ColumnLike, width: int) -> Column:
    """Left-justify to ``width`` code points, never cutting a longer value.

    A null prints as the empty string.
    """
    s = F.coalesce(_col(c).cast("string"), F.lit(""))
    return F.rpad(s, F.greatest(F.lit(width), F.length(s)), F.lit(" "))


def python_float_text(c: ColumnLike) -> Column:
    """Render a double as the shortest text that reads back to the same value.

    Matches Python's ``repr(float)`` for the values the reports print: Spark's own
    cast already gives the shortest digits with a ``.``; only values from 1e7 up to
    1e16 need the exponent form turned back into plain digits, which Python keeps
    positional. Values below 0.001 keep the exponent form (``6.7E-4``).
    """
    s = _col(c).cast("double").cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(\d+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_extract(s, pattern, 3)
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    int_part = F.concat(lead, F.rpad(frac, exp, "0"))
    rest = F.substring(frac, exp + 1, 100)
    positional = F.concat(sign, int_part, F.lit("."),
                          F.when(rest == "", F.lit("0")).otherwise(rest))
    is_big = F.regexp_like(s, F.lit(pattern)) & (exp < 16)
    return F.when(is_big, positional).otherwise(s)


def python_str_list(c: ColumnLike) -> Column:
    """Render an array of strings the way Python prints a list, prefixed ``List``.

    Each item is quoted with single quotes, or with double quotes when it holds an
    apostrophe and no double quote (Python's choice). A backslash is doubled and,
    when single quotes must be used around an apostrophe, the apostrophe is
    escaped. A null array prints as ``List[]``.
    """
    def quote(item: Column) -> Column:
        escaped = F.regexp_replace(item, r"\\", r"\\\\")
        has_apos = F.instr(item, "'") > 0
        has_dq = F.instr(item, '"') > 0
        return (F.when(has_apos & ~has_dq, F.concat(F.lit('"'), escaped, F.lit('"')))
                .otherwise(F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'"))))

    body = F.array_join(F.transform(_col(c), quote), ", ")
    return F.concat(F.lit("List["), F.coalesce(body, F.lit("")), F.lit("]"))
