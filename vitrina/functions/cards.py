"""The unit-type card grammar as native regular-expression columns.

A card block such as ``Plano Torre 3 unidades disponibles Desde S/ 412,350
Modelo B2 61.25 m² Pisos 4 al 12 2 dorms. 1 baño`` is matched once, ignoring
case, with the shortest gaps between fields. A block that does not match is kept
as a reject whose area and price fall back to the first number in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.profiles import DEFAULT_PROFILE, CardLabels
from vitrina.functions.text import area_value, collapse_ws, price_value, repair_mojibake

# What a card says, in its order. Each part is an atomic group: once found at its first
# place, it isn't sought again when a later part is missing, since a later place would
# leave that part even less text. So a text is read about once, however many cards it
# holds. Parts whose characters can overlap (model and area, floors and bedrooms) share one group.
_NUMBER = r"[\d.,]+"
_MODEL = r"[A-Za-z0-9_\-]+"


def card_pattern(labels: CardLabels = DEFAULT_PROFILE.labels, extended: bool = False) -> str:
    """The grammar with a portal's labels.

    ``extended`` is for looser cards: nothing need stand before the units, a bare '$' is a dollar
    price, the model has up to eight words and ends at the area, and floors may be a list
    ('9 y 10', '5, 7, 9') read as its range.
    """
    x = labels.pattern
    area = rf"({_NUMBER})\s*{x('area_unit')}"
    floors = r"(\d+(?:\s*(?:,|y)\s*\d+)*)" if extended else r"(\d+)"
    return "(?isU)^" + "".join([
        rf"(?>(?:{x('opening')})?{'.*?' if extended else r'\s*.+?'}(\d+)\s+{x('units')}\s+{x('available')})",
        rf"(?>.*?{x('price')}\s*(S/|US\${r'|\$' if extended else ''})\s*({_NUMBER}))",
        rf"(?>.*?{x('model')}\s*({_MODEL}(?:\s+{_MODEL}){{0,7}}?)\s*{area})" if extended else rf"(?>.*?{x('model')}\s*(?={_MODEL}))(?>({_MODEL}).*?{area})",
        rf"(?>.*?{x('floors')}\s*(?=\d))(?>{floors}(?:\s*{x('floor_range')}\s*(\d+))?.*?(\d+)\s*{x('bedrooms')})",
        rf"(?>.*?(\d+)\s*{x('bathrooms')})",
    ])


# One pass yields every field: the anchored grammar, extended to the end of the
# text, is replaced by a marker and the groups joined by a delimiter.
# Neither private-use character can occur inside a captured field.
_MARK = "\ue001"
_SEP = "\ue000"
_FIELDS = ["units", "currency", "price", "model", "area", "floor", "last_floor", "bedrooms", "bathrooms"]
_CARD_REPLACEMENT = _MARK + _SEP.join(f"${i}" for i in range(1, len(_FIELDS) + 1))


def with_card_fields(df: DataFrame, text_col: str, drop_text: bool = False, extended: bool = False, labels: CardLabels = DEFAULT_PROFILE.labels) -> DataFrame:
    """Add the typed card fields, ``raw`` and ``parse_ok`` parsed from ``text_col``.

    Staged so each step stays small: the normalised text; then one regular
    expression pass that rewrites a matching text into its delimited fields; then the typed values. A text the
    grammar does not match comes out of the rewrite unchanged. ``extended``
    uses the extended grammar, ``labels`` the words of another portal.
    """
    pattern = card_pattern(labels, extended) + ".*"
    # Normalised text is never null; saying so keeps Spark from inferring a
    # null filter that would normalise every block a second time.
    staged = df.withColumn("_card_ws", collapse_ws(F.col(text_col))).withColumn(
        "raw", F.coalesce(repair_mojibake(F.col("_card_ws")), F.lit(""))
    ).drop("_card_ws")
    rewritten = F.regexp_replace("raw", pattern, _CARD_REPLACEMENT)
    # Produced by a one-row generator: a later filter on parse_ok then stays
    # above it instead of being pushed down and running the pattern twice.
    staged = staged.select("*", F.explode(F.array(rewritten)).alias("_card_res"))
    ok = F.col("_card_res") != F.col("raw")
    fields = F.split(F.substring("_card_res", 2, 1 << 30), _SEP, -1)
    staged = staged.withColumn("_card_ok", ok).withColumn("_card_f", F.when(ok, fields))
    g = {i: F.nullif(F.col("_card_f")[k], F.lit("")) for k, i in enumerate(_FIELDS)}
    ok = F.col("_card_ok")
    null_long = F.lit(None).cast("bigint")
    floors_min, floors_max = g["floor"].try_cast("bigint"), F.coalesce(g["last_floor"], g["floor"]).try_cast("bigint")
    currency = g["currency"]
    if extended:
        floor_list = F.transform(F.split(g["floor"], r"\s*(?:,|y)\s*"), lambda x: x.try_cast("bigint"))
        floors_min = F.array_min(floor_list)
        floors_max = F.coalesce(g["last_floor"].try_cast("bigint"), F.array_max(floor_list))
        currency = F.when(g["currency"] == "$", F.lit("US$")).otherwise(g["currency"])

    def pick(parsed: Column, rejected: Column) -> Column:
        return F.when(ok, parsed).otherwise(rejected)

    out = staged.select(
        "*",
        pick(F.coalesce(g["model"], F.lit("")), F.lit("")).alias("modelo"),
        pick(area_value(g["area"], normalized=True), area_value("raw", normalized=True)).alias("area_m2"),
        pick(price_value(g["price"], normalized=True), price_value("raw", normalized=True)).alias("precio_desde"),
        pick(currency, F.lit(None).cast("string")).alias("moneda"),
        pick(g["units"].try_cast("bigint"), null_long).alias("unidades_disponibles"),
        pick(floors_min, null_long).alias("piso_min"),
        pick(floors_max, null_long).alias("piso_max"),
        pick(g["bedrooms"].try_cast("bigint"), null_long).alias("dormitorios"),
        pick(g["bathrooms"].try_cast("bigint"), null_long).alias("banos"),
        ok.alias("parse_ok"),
    ).drop("_card_res", "_card_ok", "_card_f")
    return out.drop(text_col) if drop_text and text_col != "raw" else out
