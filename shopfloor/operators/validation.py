"""Typing and checking text typed into the shop's forms.

Each form field has a kind: ``int`` (a sign and ASCII digits, untrimmed, within
32 bits), ``double`` (trimmed decimal text, finite) or ``yes_no`` (trimmed and
lower-cased ``y`` or ``n``). Null fails every kind. Validation adds a typed
``<field>_value`` column per field, null on failure, and an ``errors`` column
listing the failed fields in field order, joined by commas, or ''.

Everything is a projection of built-in expressions, so validation fuses into
the scan and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.parsing import parse_double, parse_int, parse_yes_no

PARSERS = {"int": parse_int, "double": parse_double, "yes_no": parse_yes_no}

# Field kinds of a form entry, in the order errors are listed.
FORM_FIELDS: dict[str, str] = {
    "item_id": "int",
    "quantity": "int",
    "unit_cost": "double",
    "distance_km": "int",
    "confirm": "yes_no",
}

# Names of the typed columns in the loaded table.
LOADED_NAMES: dict[str, str] = {
    "item_id": "item_id",
    "quantity": "quantity",
    "unit_cost": "unit_cost",
    "distance_km": "distance_km",
    "confirm": "confirmed",
}


def typed_values(kinds: Mapping[str, str]) -> dict[str, Column]:
    """The typed value expression of each field."""
    return {name: PARSERS[kind](F.col(name)) for name, kind in kinds.items()}


def validate_fields(df: DataFrame, kinds: Mapping[str, str] = FORM_FIELDS,
                    key: str = "entry_id") -> DataFrame:
    """``key``, a typed ``<field>_value`` per field and the ``errors`` list."""
    values = typed_values(kinds)
    errors = F.concat_ws(",", *[F.when(v.isNull(), F.lit(name)) for name, v in values.items()])
    return df.select(key, *[v.alias(f"{name}_value") for name, v in values.items()],
                     errors.alias("errors"))


def split_valid(df: DataFrame, kinds: Mapping[str, str] = FORM_FIELDS, key: str = "entry_id",
                names: Mapping[str, str] = LOADED_NAMES) -> tuple[DataFrame, DataFrame]:
    """Rows to load (typed, renamed) and rows to quarantine (original text and errors).

    Every input row lands in exactly one of the two.
    """
    values = typed_values(kinds)
    errors = F.concat_ws(",", *[F.when(v.isNull(), F.lit(name)) for name, v in values.items()])
    checked = df.select("*", *[v.alias(f"_{name}") for name, v in values.items()],
                        errors.alias("errors"))
    good = checked.where(F.col("errors") == "").select(
        key, *[F.col(f"_{name}").alias(names[name]) for name in kinds])
    bad = checked.where(F.col("errors") != "").select(key, *kinds, "errors")
    return good, bad
