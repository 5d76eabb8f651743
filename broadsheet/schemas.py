"""Declared schemas for the site's tables and logs. Timestamps are in UTC and stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Composite key shared by reactions, ratings and recommendations.
USER_NEWS_KEY = ["user_id", "news_id"]


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

SCHEMAS = {
    "corpus_folders": _schema(folder=_TEXT),
    "corpus_files": _schema(path=_TEXT, modified_at=_TIME, content=BinaryType()),
    "users": _schema(user_id=_LONG, username=_TEXT),
    "news": _schema(
        news_id=_LONG,
        category=_TEXT,
        content=_TEXT,
        click_count=_LONG,
        like_count=_LONG,
    ),
    "user_clicks": _schema(user_id=_LONG, news_id=_LONG, react=_TEXT),
    "feedback": _schema(
        event_id=_LONG, ts=_TIME, user_id=_LONG, news_id=_LONG, action=_TEXT
    ),
    "feed_requests": _schema(request_id=_LONG, ts=_TIME, user_id=_LONG, page=_TEXT),
    "detail_requests": _schema(
        request_id=_LONG, ts=_TIME, user_id=_LONG, news_id=_LONG
    ),
    "login_attempts": _schema(request_id=_LONG, ts=_TIME, username=_TEXT),
    "embeddings": _schema(vec_id=_LONG, embedding=ArrayType(FloatType())),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` unless `actual_schema` matches the declared schema for `name`. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"table {name}: {'; '.join(mismatches)}")
