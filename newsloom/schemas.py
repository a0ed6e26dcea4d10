"""Schemas of the article table and of the supporting tables.

The article table keeps the feed's own column names and nesting, so that SQL written
against paths such as ``V1Themes.V1Theme`` or ``V2GCAM.DictionaryDimId`` works on it.
All fields are nullable.
"""

from __future__ import annotations

# Column names of the 27 tab-separated feed fields, in feed order.
FEED_COLUMNS = [
    "GkgRecordId",
    "V21Date",
    "V2SrcCollectionId",
    "V2SrcCmnName",
    "V2DocId",
    "V1Counts",
    "V21Counts",
    "V1Themes",
    "V2EnhancedThemes",
    "V1Locations",
    "V2Locations",
    "V1Persons",
    "V2Persons",
    "V1Orgs",
    "V2Orgs",
    "V15Tone",
    "V21EnhancedDates",
    "V2GCAM",
    "V21ShareImg",
    "V21RelImg",
    "V21SocImage",
    "V21SocVideo",
    "V21Quotations",
    "V21AllNames",
    "V21Amounts",
    "V21TransInfo",
    "V2ExtrasXML",
]

FIELD_COUNT = len(FEED_COLUMNS)

COUNT_ITEM = (
    "CountType:string,Count:bigint,ObjectType:string,LocationType:int,FullName:string,"
    "CountryCode:string,ADM1Code:string,LocationLatitude:decimal(9,7),"
    "LocationLongitude:decimal(10,7),FeatureId:string"
)

# DDL of each decoded article column.
ARTICLE_DDL = {
    "GkgRecordId": "struct<Date:bigint,Translingual:boolean,NumberInBatch:int>",
    "V21Date": "struct<V21Date:timestamp>",
    "V2SrcCollectionId": "struct<V2SrcCollectionId:string>",
    "V2SrcCmnName": "struct<V2SrcCmnName:string>",
    "V2DocId": "struct<V2DocId:string>",
    "V1Counts": f"array<struct<{COUNT_ITEM}>>",
    "V21Counts": f"array<struct<{COUNT_ITEM},CharOffset:int>>",
    "V1Themes": "struct<V1Theme:array<string>>",
    "V2EnhancedThemes": "array<struct<V2Theme:string,CharOffset:int>>",
    "V1Locations": (
        "array<struct<LocationType:int,FullName:string,CountryCode:string,ADM1Code:string,"
        "LocationLatitude:decimal(9,7),LocationLongitude:decimal(10,7),FeatureId:string>>"
    ),
    "V2Locations": (
        "array<struct<LocationType:int,FullName:string,CountryCode:string,ADM1Code:string,"
        "ADM2Code:string,LocationLatitude:decimal(9,7),LocationLongitude:decimal(10,7),"
        "FeatureId:string,CharOffset:int>>"
    ),
    "V1Persons": "struct<V1Person:array<string>>",
    "V2Persons": "array<struct<V1Person:string,CharOffset:int>>",
    "V1Orgs": "struct<V1Org:array<string>>",
    "V2Orgs": "array<struct<V1Org:string,CharOffset:int>>",
    "V15Tone": (
        "struct<Tone:double,PositiveScore:double,NegativeScore:double,Polarity:double,"
        "ActivityRefDensity:double,SelfGroupRefDensity:double,WordCount:int>"
    ),
    "V21EnhancedDates": "array<struct<DateResolution:int,Month:int,Day:int,Year:int,CharOffset:int>>",
    "V2GCAM": "array<struct<DictionaryDimId:string,Score:double>>",
    "V21ShareImg": "struct<V21ShareImg:string>",
    "V21RelImg": "struct<V21RelImg:array<string>>",
    "V21SocImage": "struct<V21SocImage:array<string>>",
    "V21SocVideo": "struct<V21SocVideo:array<string>>",
    "V21Quotations": "array<struct<Offset:int,CharLength:int,Verb:string,Quote:string>>",
    "V21AllNames": "array<struct<Name:string,CharOffset:int>>",
    "V21Amounts": "array<struct<Amount:double,Object:string,Offset:int>>",
    "V21TransInfo": "struct<Srclc:string,Eng:string>",
    "V2ExtrasXML": (
        "struct<Title:string,Author:string,Links:string,AltUrl:string,AltUrlAmp:string,"
        "PubTimestamp:timestamp>"
    ),
}

# DDL of the whole article table, usable wherever Spark takes a schema string.
ARTICLE_SCHEMA = ", ".join(f"{c} {ARTICLE_DDL[c]}" for c in FEED_COLUMNS)

# Lake rows: the article columns plus the base name of the feed file they came from.
# The partition columns version/year/month/day live in the folder names.
LAKE_DDL = ARTICLE_SCHEMA + ", source_file string"

INVENTORY_DDL = (
    "file_name string, gkg_record_id string, gkg_timestamp timestamp, translingual boolean, "
    "csv_size_mb decimal(18,6), local_download_time timestamp"
)

LEDGER_COLUMNS = [
    "gkg_record_id",
    "translingual",
    "file_name",
    "gkg_timestamp",
    "local_download_time",
    "etl_timestamp",
    "csv_size_mb",
    "total_rows",
]

LEDGER_DDL = (
    "gkg_record_id string, translingual boolean, file_name string, gkg_timestamp timestamp, "
    "local_download_time timestamp, etl_timestamp timestamp, csv_size_mb decimal(18,6), "
    "total_rows bigint"
)

LEDGER_SCHEMA = LEDGER_DDL

URL_DDL = "numeric_date_time bigint, url_suffix string, gkg_url string"

CODEBOOK_COLUMNS = [
    "Variable",
    "DictionaryID",
    "DimensionID",
    "ValueType",
    "LanguageCode",
    "DictionaryHumanName",
    "DimensionHumanName",
    "DictionaryCitation",
]

CODEBOOK_DDL = (
    "Variable string, DictionaryID int, DimensionID int, ValueType string, LanguageCode string, "
    "DictionaryHumanName string, DimensionHumanName string, DictionaryCitation string"
)
