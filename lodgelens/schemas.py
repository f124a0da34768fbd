"""Raw table schemas. Scores and dates are ingested as strings and parsed by the jobs."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ASPECT_COLUMNS = ("location", "cleanliness", "service", "facilities", "value_for_money")
SCORE_COLUMNS = ("total_score", *ASPECT_COLUMNS)
LISTING_INFO_COLUMNS = ("hotel_id", "hotel_name", "hotel_rank", "hotel_address")
DISPLAY_COLUMNS = ("hotel_name", "hotel_rank", "total_score")
GUEST_COLUMNS = ("reviewer_name", "nationality", "group_name")
REVIEW_COLUMNS = (
    "hotel_id",
    *GUEST_COLUMNS,
    "room_type",
    "score",
    "score_level",
    "review_date",
    "title",
    "body",
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


_LISTING_FIELDS = {
    **_string_fields(*LISTING_INFO_COLUMNS, *SCORE_COLUMNS),
    "comments_count": LongType(),
    "hotel_description": StringType(),
}
_REQUEST_FIELDS = {"request_id": LongType(), "requested_at": TimestampType()}

RAW_TABLE_SCHEMAS = {
    "hotels": _table(listing_no=LongType(), **_LISTING_FIELDS),
    "hotel_updates": _table(
        update_no=LongType(), crawled_at=TimestampType(), **_LISTING_FIELDS
    ),
    "hotel_reviews": _table(
        review_no=LongType(),
        **_string_fields(*REVIEW_COLUMNS),
        collected_at=TimestampType(),
    ),
    "hotel_files": _table(file_no=LongType(), content=StringType()),
    "review_files": _table(file_no=LongType(), content=StringType()),
    "search_requests": _table(
        **_REQUEST_FIELDS,
        **_string_fields("query_text", "search_method"),
        min_comments=IntegerType(),
        num_results=IntegerType(),
    ),
    "recommend_requests": _table(
        **_REQUEST_FIELDS, **_string_fields(*GUEST_COLUMNS), num_results=IntegerType()
    ),
    "hotel_lookups": _table(**_REQUEST_FIELDS, hotel_id=StringType()),
    "stop_words": _table(word=StringType()),
    "compound_words": _table(word=StringType()),
}
