"""Column expressions that decode one raw feed field into its typed article column.

Every decoder is a pure function from the raw field (a string Column) to a typed
Column built only from native Spark expressions, so decoding runs inside the JVM and
Catalyst prunes the decoders a query does not need.

The rules, shared by all list columns:

* a list is split on its item delimiter; some columns drop the final item, empty or
  not, because the feed ends those lists with a delimiter;
* an item is split on its sub-field delimiter; an item with the wrong number of
  sub-fields becomes a default item (``''`` for text, 0 for numbers);
* an unreadable number or time is NULL in its own leaf and never fails the job;
* an empty field is NULL (with the exceptions documented per column);
* nothing is trimmed, case-folded, de-duplicated or re-ordered.

A line that does not have exactly 27 fields gives NULL raw fields, and every decoder
maps a NULL field to a NULL column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.stamps import parse_stamp
from newsloom.functions.text import drop_last, split_on, token

Leaf = tuple[str, str]  # (field name, Spark SQL type)

# Sub-fields of an event-count item, in feed order.
COUNT_LEAVES: list[Leaf] = [
    ("CountType", "string"),
    ("Count", "bigint"),
    ("ObjectType", "string"),
    ("LocationType", "int"),
    ("FullName", "string"),
    ("CountryCode", "string"),
    ("ADM1Code", "string"),
    ("LocationLatitude", "decimal(9,7)"),
    ("LocationLongitude", "decimal(10,7)"),
    ("FeatureId", "string"),
]
V1_LOCATION_LEAVES: list[Leaf] = [
    ("LocationType", "int"),
    ("FullName", "string"),
    ("CountryCode", "string"),
    ("ADM1Code", "string"),
    ("LocationLatitude", "decimal(9,7)"),
    ("LocationLongitude", "decimal(10,7)"),
    ("FeatureId", "string"),
]
V2_LOCATION_LEAVES: list[Leaf] = [
    ("LocationType", "int"),
    ("FullName", "string"),
    ("CountryCode", "string"),
    ("ADM1Code", "string"),
    ("ADM2Code", "string"),
    ("LocationLatitude", "decimal(9,7)"),
    ("LocationLongitude", "decimal(10,7)"),
    ("FeatureId", "string"),
    ("CharOffset", "int"),
]
DATE_LEAVES: list[Leaf] = [
    ("DateResolution", "int"),
    ("Month", "int"),
    ("Day", "int"),
    ("Year", "int"),
    ("CharOffset", "int"),
]
QUOTE_LEAVES: list[Leaf] = [
    ("Offset", "int"),
    ("CharLength", "int"),
    ("Verb", "string"),
    ("Quote", "string"),
]
AMOUNT_LEAVES: list[Leaf] = [("Amount", "double"), ("Object", "string"), ("Offset", "int")]
TONE_LEAVES: list[Leaf] = [
    ("Tone", "double"),
    ("PositiveScore", "double"),
    ("NegativeScore", "double"),
    ("Polarity", "double"),
    ("ActivityRefDensity", "double"),
    ("SelfGroupRefDensity", "double"),
    ("WordCount", "int"),
]

# Collection codes of field 2; any other value decodes to the string 'null'.
COLLECTIONS = {
    "1": "WEB",
    "2": "CITATIONONLY",
    "3": "CORE",
    "4": "DTIC",
    "5": "JSTOR",
    "6": "NONTEXTUALSOURCE",
    "_": "WEB",
}

# Extras tags and the V2ExtrasXML field each fills. The AMP URL goes to AltUrl and the
# mobile URL to AltUrlAmp, as the article schema has always stored them.
EXTRAS_TAGS: list[tuple[str, str]] = [
    ("Title", "PAGE_TITLE"),
    ("Author", "PAGE_AUTHORS"),
    ("Links", "PAGE_LINKS"),
    ("AltUrl", "PAGE_ALTURL_AMP"),
    ("AltUrlAmp", "PAGE_ALTURL_MOBILE"),
]
PUBTIME_TAG = "PAGE_PRECISEPUBTIMESTAMP"


def _is_coordinate(sql_type: str) -> bool:
    return sql_type.startswith("decimal")


def _leaf(parts: Column, i: int, sql_type: str) -> Column:
    raw = F.get(parts, i)
    if sql_type == "string":
        return raw
    value = raw.try_cast(sql_type)
    if _is_coordinate(sql_type):
        # A blank coordinate means 0, not unknown.
        return F.when(raw == F.lit(""), F.lit(0).cast(sql_type)).otherwise(value)
    return value


def _default(leaves: Sequence[Leaf]) -> Column:
    return F.struct(
        *[(F.lit("") if t == "string" else F.lit(0).cast(t)).alias(n) for n, t in leaves]
    )


def _item(parts: Column, leaves: Sequence[Leaf], arity: int, at_least: bool = False) -> Column:
    count = F.size(parts)
    ok = count >= arity if at_least else count == arity
    value = F.struct(*[_leaf(parts, i, t).alias(n) for i, (n, t) in enumerate(leaves)])
    return F.when(ok, value).otherwise(_default(leaves))


def _items(
    field: Column,
    item_sep: str,
    sub_sep: str,
    leaves: Sequence[Leaf],
    arity: int,
    *,
    drop: bool,
    at_least: bool = False,
) -> Column:
    items = split_on(field, item_sep)
    if drop:
        items = drop_last(items)
    # Split each item once, then build its struct from the bound sub-field array.
    parts = F.transform(items, lambda it: split_on(it, sub_sep))
    decoded = F.transform(parts, lambda p: _item(p, leaves, arity, at_least))
    return F.when(field == F.lit(""), F.lit(None)).otherwise(decoded)


def _strings(field: Column, sep: str, *, drop: bool) -> Column:
    items = split_on(field, sep)
    return drop_last(items) if drop else items


def _wrapped(field: Column, name: str, value: Column) -> Column:
    """A one-field struct, NULL for an empty field."""
    return F.when(field == F.lit(""), F.lit(None)).otherwise(F.struct(value.alias(name)))


# ---- fields 0-4: identity -------------------------------------------------------------


def record_id(field: Column) -> Column:
    """``<stamp>-[T]<n>``: the batch stamp, the translated flag and the record number."""
    stamp = token(field, "-", 1)
    rest = token(field, "-", 2)
    translated = rest.startswith("T")
    number = F.when(translated, token(rest, "T", 2)).otherwise(rest)
    value = F.struct(
        stamp.try_cast("bigint").alias("Date"),
        translated.alias("Translingual"),
        number.try_cast("int").alias("NumberInBatch"),
    )
    empty = F.struct(
        F.lit(0).cast("bigint").alias("Date"),
        F.lit(False).alias("Translingual"),
        F.lit(0).alias("NumberInBatch"),
    )
    return F.when(field == F.lit(""), empty).otherwise(value)


def record_date(field: Column) -> Column:
    return F.struct(parse_stamp(field).alias("V21Date"))


def collection(field: Column) -> Column:
    code = F.lit("null")
    for key, name in reversed(list(COLLECTIONS.items())):
        code = F.when(field == F.lit(key), F.lit(name)).otherwise(code)
    return F.struct(code.alias("V2SrcCollectionId"))


def source_name(field: Column) -> Column:
    return F.struct(field.alias("V2SrcCmnName"))


def document_id(field: Column) -> Column:
    return F.struct(field.alias("V2DocId"))


# ---- fields 5-14: counts, themes, places, people, organisations ------------------------


def v1_counts(field: Column) -> Column:
    return _items(field, ";", "#", COUNT_LEAVES, 10, drop=True, at_least=True)


def v21_counts(field: Column) -> Column:
    # Ten sub-fields are enough; the offset is the eleventh and NULL when absent.
    leaves = COUNT_LEAVES + [("CharOffset", "int")]
    return _items(field, ";", "#", leaves, 10, drop=True, at_least=True)


def v1_themes(field: Column) -> Column:
    return _wrapped(field, "V1Theme", _strings(field, ";", drop=True))


def v2_themes(field: Column) -> Column:
    return _items(field, ";", ",", [("V2Theme", "string"), ("CharOffset", "int")], 2, drop=True)


def v1_locations(field: Column) -> Column:
    return _items(field, ";", "#", V1_LOCATION_LEAVES, 7, drop=False)


def v2_locations(field: Column) -> Column:
    return _items(field, ";", "#", V2_LOCATION_LEAVES, 9, drop=False)


def v1_persons(field: Column) -> Column:
    return _wrapped(field, "V1Person", _strings(field, ";", drop=False))


def v2_persons(field: Column) -> Column:
    return _items(field, ";", ",", [("V1Person", "string"), ("CharOffset", "int")], 2, drop=False)


def v1_orgs(field: Column) -> Column:
    return _wrapped(field, "V1Org", _strings(field, ";", drop=False))


def v2_orgs(field: Column) -> Column:
    return _items(field, ";", ",", [("V1Org", "string"), ("CharOffset", "int")], 2, drop=False)


# ---- fields 15-17: tone, dates, content dimensions --------------------------------------


def tone(field: Column) -> Column:
    """Six scores and the word count; extra items are ignored, an empty field is all 0."""
    parts = split_on(field, ",")
    value = F.struct(*[F.get(parts, i).try_cast(t).alias(n) for i, (n, t) in enumerate(TONE_LEAVES)])
    return F.when(field == F.lit(""), _default(TONE_LEAVES)).otherwise(value)


def mentioned_dates(field: Column) -> Column:
    return _items(field, ";", "#", DATE_LEAVES, 5, drop=False)


def gcam(field: Column) -> Column:
    """``key:score`` items; ``wc`` is an ordinary key and repeated keys stay separate.

    An empty item is ('', 0.0); an item without a readable score keeps its key with a
    NULL score; parts after the second ``:`` are ignored.
    """

    def entry(it: Column) -> Column:
        # A line has hundreds of items, and substring_index needs no pattern for each.
        score = F.substring_index(F.substring_index(it, ":", 2), ":", -1).try_cast("double")
        return F.struct(
            F.substring_index(it, ":", 1).alias("DictionaryDimId"),
            F.when(it.contains(":"), score).when(it == F.lit(""), F.lit(0.0)).alias("Score"),
        )

    decoded = F.transform(split_on(field, ","), entry)
    return F.when(field == F.lit(""), F.lit(None)).otherwise(decoded)


# ---- fields 18-24: media, quotations, names, amounts ------------------------------------


def share_image(field: Column) -> Column:
    return _wrapped(field, "V21ShareImg", field)


def related_images(field: Column) -> Column:
    return _wrapped(field, "V21RelImg", _strings(field, ";", drop=False))


def social_images(field: Column) -> Column:
    return _wrapped(field, "V21SocImage", _strings(field, ";", drop=True))


def social_videos(field: Column) -> Column:
    return _wrapped(field, "V21SocVideo", _strings(field, ";", drop=True))


def quotations(field: Column) -> Column:
    return _items(field, "#", "|", QUOTE_LEAVES, 4, drop=False)


def all_names(field: Column) -> Column:
    return _items(field, ";", ",", [("Name", "string"), ("CharOffset", "int")], 2, drop=False)


def amounts(field: Column) -> Column:
    return _items(field, ";", ",", AMOUNT_LEAVES, 3, drop=True)


# ---- fields 25-26: translation and extras -----------------------------------------------


def translation(field: Column) -> Column:
    """``srclc:<lang>;eng:<engine>`` to labelled values.

    An empty field is a struct of NULLs; a field without exactly two parts is ('', NULL).
    """
    parts = split_on(field, ";")
    two = F.struct(
        F.concat(F.lit("srclc: "), token(F.get(parts, 0), ":", 2)).alias("Srclc"),
        F.concat(F.lit("eng: "), token(F.get(parts, 1), ":", 2)).alias("Eng"),
    )
    other = F.struct(F.lit("").alias("Srclc"), F.lit(None).cast("string").alias("Eng"))
    empty = F.struct(F.lit(None).cast("string").alias("Srclc"), F.lit(None).cast("string").alias("Eng"))
    return (
        F.when(field == F.lit(""), empty)
        .when(F.size(parts) == 2, two)
        .otherwise(other)
    )


def _tag_value(pieces: Column, tag: str) -> Column:
    """Text of the last ``TAG>...</TAG`` piece, from its first ``>`` to the next ``<`` or ``>``."""
    matches = F.filter(pieces, lambda p: p.startswith(f"{tag}>") & p.endswith(f"</{tag}"))
    last = F.try_element_at(matches, F.lit(-1))
    return F.nullif(F.regexp_extract(last, r"^[^>]*>([^<>]*)", 1), F.lit(""))


def _pieces(field: Column) -> Column:
    return split_on(F.btrim(F.btrim(field, F.lit("<")), F.lit(">")), "><")


def extras_tag(field: Column, tag: str) -> Column:
    """Text of one tag of the extras field; NULL if missing or empty."""
    return _tag_value(_pieces(field), tag)


def extras(field: Column) -> Column:
    """Title, authors, links, alternate URLs and publication time from the extras field.

    The field is not parsed as XML: outer ``<`` and ``>`` are stripped, the rest is split
    on ``><`` and each known tag is read from its pieces. Entities stay encoded.
    """

    def values(pieces: Column) -> Column:
        tags = [_tag_value(pieces, tag).alias(name) for name, tag in EXTRAS_TAGS]
        return F.struct(*tags, parse_stamp(_tag_value(pieces, PUBTIME_TAG)).alias("PubTimestamp"))

    # Split the field once, then read every tag from the bound pieces.
    decoded = F.get(F.transform(F.array(_pieces(field)), values), 0)
    empty = F.struct(
        *[F.lit(None).cast("string").alias(n) for n, _ in EXTRAS_TAGS],
        F.lit(None).cast("timestamp").alias("PubTimestamp"),
    )
    return F.when(field == F.lit(""), empty).otherwise(decoded)


# Decoder of each article column, in feed order.
DECODERS: dict[str, Callable[[Column], Column]] = {
    "GkgRecordId": record_id,
    "V21Date": record_date,
    "V2SrcCollectionId": collection,
    "V2SrcCmnName": source_name,
    "V2DocId": document_id,
    "V1Counts": v1_counts,
    "V21Counts": v21_counts,
    "V1Themes": v1_themes,
    "V2EnhancedThemes": v2_themes,
    "V1Locations": v1_locations,
    "V2Locations": v2_locations,
    "V1Persons": v1_persons,
    "V2Persons": v2_persons,
    "V1Orgs": v1_orgs,
    "V2Orgs": v2_orgs,
    "V15Tone": tone,
    "V21EnhancedDates": mentioned_dates,
    "V2GCAM": gcam,
    "V21ShareImg": share_image,
    "V21RelImg": related_images,
    "V21SocImage": social_images,
    "V21SocVideo": social_videos,
    "V21Quotations": quotations,
    "V21AllNames": all_names,
    "V21Amounts": amounts,
    "V21TransInfo": translation,
    "V2ExtrasXML": extras,
}


def decode_field(name: str, field: Column) -> Column:
    """Decode one raw field into article column ``name``; a NULL field gives NULL."""
    return F.when(field.isNotNull(), DECODERS[name](field)).alias(name)
