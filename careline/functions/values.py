"""Column expressions for measurement values and units.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the row path.  The conversion rules are SQL
snippets: the whole rule chain becomes one ``CASE`` expression, which is cheap
to build and reads the same way in any SQL engine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that reads as a number, ignoring outer white space: decimal or scientific
# notation, or the special values NaN and (signed) infinity in any case.
NUMERIC_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:[+-]?nan|[+-]?inf(inity)?))\s*$"


def text_to_double(text: Column) -> Column:
    """Measurement text as a double: outer white space ignored, ``NaN`` is NaN, other words null.

    The pattern check keeps suffixed text such as ``1d`` null, which a bare cast
    would accept; the cast itself ignores outer white space.  A signed NaN, which
    the cast rejects, is NaN as well.
    """
    return F.when(text.rlike(NUMERIC_TEXT),
                  F.coalesce(text.try_cast("double"), F.lit(float("nan"))))


@dataclass(frozen=True)
class UnitRule:
    """One unit conversion written as SQL.

    When ``matches`` holds for the lower-cased unit (written ``{unit}``), the
    value (written ``{value}``) becomes ``convert`` and the unit becomes ``unit``.
    """

    name: str
    matches: str
    convert: str
    unit: str


# The metric conversions applied to chart and lab values, tested in this order on
# the lower-cased unit text; the first rule that matches wins.
METRIC_RULES: tuple[UnitRule, ...] = (
    UnitRule("ounces", "{unit} LIKE '%oz%'", "{value} / 16 * 0.45359237", "kg"),
    UnitRule("pounds", "{unit} LIKE '%lbs%'", "{value} * 0.45359237", "kg"),
    UnitRule("fahrenheit", "{unit} LIKE '%deg%f%' OR {unit} = '?f'",
             "round(({value} - 32) * 5 / 9, 15)", "Deg C"),
    UnitRule("inches", "{unit} = 'in' OR {unit} LIKE '%inch%'", "{value} * 2.54", "cm"),
)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _case(rules: tuple[UnitRule, ...], lower_unit: str, pick, otherwise: str) -> str:
    if not rules:
        return otherwise
    branches = " ".join(f"WHEN {r.matches.format(unit=lower_unit)} THEN {pick(r)}" for r in rules)
    return f"CASE {branches} ELSE {otherwise} END"


def value_case_sql(rules: tuple[UnitRule, ...], number: str, lower_unit: str) -> str:
    """SQL of the converted value, from SQL of the parsed number and of the lower-cased unit."""
    return _case(rules, lower_unit, lambda r: r.convert.format(value=number), number)


def unit_case_sql(rules: tuple[UnitRule, ...], unit: str, lower_unit: str) -> str:
    """SQL of the converted unit; unmatched and null units are unchanged."""
    return _case(rules, lower_unit, lambda r: _literal(r.unit), unit)


def applies_sql(rules: tuple[UnitRule, ...], lower_unit: str) -> str:
    """SQL that is true when some rule applies to the unit (false for a null unit)."""
    return _case(rules, lower_unit, lambda r: "true", "false")


_NUMBER = "__number"
_LOWER_UNIT = "__lower_unit"


def convert_units(df: DataFrame, value: str = "value", unit: str = "valueuom",
                  rules: tuple[UnitRule, ...] = METRIC_RULES,
                  text_key: str | None = None) -> DataFrame:
    """Replace the text column ``value`` and the unit ``unit`` by the metric double and unit.

    The parsed number and the lower-cased unit are computed once in their own
    projection and shared by every rule branch, which keeps the generated code
    small.  With ``text_key`` set, a further column of that name holds the raw
    text for unconverted rows and the converted number as text otherwise (the
    identity of a reposted result).  Column order is kept.
    """
    staged = df.select("*", text_to_double(F.col(value)).alias(_NUMBER),
                       F.lower(F.col(unit)).alias(_LOWER_UNIT))
    new_value = value_case_sql(rules, _NUMBER, _LOWER_UNIT)
    new_unit = unit_case_sql(rules, f"`{unit}`", _LOWER_UNIT)
    out = []
    for c in df.columns:
        if c == value:
            out.append(F.expr(new_value).alias(value))
        elif c == unit:
            out.append(F.expr(new_unit).alias(unit))
        else:
            out.append(F.col(f"`{c}`"))
    if text_key is not None:
        out.append(F.expr(
            f"CASE WHEN {applies_sql(rules, _LOWER_UNIT)} THEN CAST({new_value} AS STRING) "
            f"ELSE `{value}` END").alias(text_key))
    return staged.select(*out)
