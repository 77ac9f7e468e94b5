"""Fixed schemas of the tables the jobs read and write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S = StringType()
_LIST = ArrayType(StringType())

LANDED_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("run_id", LongType()),
        StructField("source", _S),
        StructField("query", _S),
        StructField("page_no", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", _S),
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
    ]
)

# The 13 record columns of a trial, in stored order.
RECORD_FIELDS = [
    StructField("id", _S),
    StructField("source", _S),
    StructField("title", _S),
    StructField("status", _S),
    StructField("phase", _S),
    StructField("sponsor", _S),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("conditions", _LIST),
    StructField("interventions", _LIST),
    StructField("countries", _LIST),
    StructField("source_url", _S),
    StructField("ingested_at", TimestampType()),
]
RECORD_COLUMNS = [f.name for f in RECORD_FIELDS]
# The 11 columns an upsert overwrites: everything but the key.
VALUE_COLUMNS = RECORD_COLUMNS[2:]
ARRAY_COLUMNS = ["conditions", "interventions", "countries"]

TRIAL_RECORDS = StructType(
    [
        StructField("record_id", LongType()),
        StructField("run_id", LongType()),
        StructField("source", _S),
        StructField("query", _S),
        StructField("page_no", IntegerType()),
        StructField("pos", LongType()),
    ]
    + [f for f in RECORD_FIELDS if f.name != "source"]
)

AUDIT_FIELDS = [
    StructField("created_at", TimestampType()),
    StructField("updated_at", TimestampType()),
    StructField("is_deleted", BooleanType()),
]
STORED_TRIALS = StructType(RECORD_FIELDS + AUDIT_FIELDS)
STORED_COLUMNS = [f.name for f in STORED_TRIALS.fields]
KEY_COLUMNS = ["id", "source"]

# Extracted trial rows carry where they came from: the page and the position on it.
EXTRACTED_TRIALS = StructType(
    [StructField("page_id", LongType()), StructField("pos", IntegerType())] + RECORD_FIELDS
)
EXTRACTED_COLUMNS = [f.name for f in EXTRACTED_TRIALS.fields]

COUNTRY_CODES = StructType([StructField("code", _S), StructField("name", _S)])
SECONDARY_IDS = StructType(
    [
        StructField("link_id", LongType()),
        StructField("source", StringType()),
        StructField("id", StringType()),
        StructField("secondary_id", StringType()),
    ]
)

SOURCE_PRIORITIES = StructType([StructField("source", _S), StructField("priority", IntegerType())])

# The fields of an XML export <trial> that extraction reads.
XML_TRIAL = StructType(
    [
        StructField(
            "main",
            StructType(
                [
                    StructField(n, _S)
                    for n in (
                        "trial_id",
                        "primary_sponsor",
                        "public_title",
                        "scientific_title",
                        "date_registration",
                        "date_enrolment",
                        "recruitment_status",
                        "url",
                        "phase",
                        "hc_freetext",
                    )
                ]
            ),
        ),
        StructField("countries", StructType([StructField("country2", _LIST)])),
        StructField("health_condition_keyword", StructType([StructField("hc_keyword", _LIST)])),
        StructField("intervention_keyword", StructType([StructField("i_keyword", _LIST)])),
    ]
)
XML_EXPORT = StructType([StructField("trial", ArrayType(XML_TRIAL))])

SOURCES = ("EUCTR", "WHO_ICTRP", "ISRCTN")
