"""Decode raw price and volume records into typed rows, or reasons to reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.payloads import (
    failed_check,
    finite,
    is_object,
    parse_object,
    payload_text,
)
from tickflow.functions.times import parse_event_time, utc_event_time
from tickflow.sources.feeds import RECORD_KEY

PRICE_MEASURES = ["price", "open_price", "high_price", "low_price"]
VOLUME_MEASURES = ["volume"]


# Text that is a number beyond doubt: no blanks, separators or exponents.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def decode_feed(raw: DataFrame, measures: list[str], repair: bool = False) -> DataFrame:
    """Decode every record; valid rows have a null ``reason``.

    With ``repair``, two faults are mended that leave no doubt about what was
    meant: a time with a zone becomes its UTC wall time, and a plain number sent
    as text becomes that number.

    Output columns: topic, partition, offset, broker_ts, value, is_object,
    timestamp_text, symbol, the measures, timestamp and reason. Narrow: no
    shuffle. Each payload is parsed once: the parse and the field types sit
    behind generators, which the optimizer does not inline into later
    expressions or filters.
    """
    fields = ["symbol", "timestamp", *measures]
    keep = [*RECORD_KEY, "broker_ts", "value"]
    text = payload_text(F.col("value"))
    parsed = raw.select(
        *keep,
        F.inline(F.array(F.struct(text.alias("_text"), parse_object(text, fields).alias("_j")))),
    )
    j = F.col("_j")
    typed = parsed.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col("_text"),
                    is_object(j).alias("is_object"),
                    *[F.schema_of_variant(j[f]).alias(f"_t_{f}") for f in fields],
                    F.try_variant_get(j["symbol"], "$", "string").alias("_v_symbol"),
                    F.try_variant_get(j["timestamp"], "$", "string").alias("_v_timestamp"),
                    *[F.try_variant_get(j[m], "$", "double").alias(f"_v_{m}") for m in measures],
                    *[F.try_variant_get(j[m], "$", "string").alias(f"_s_{m}") for m in measures if repair],
                )
            )
        ),
    )
    kind = {f: F.col(f"_t_{f}") for f in fields}
    numbers = {m: F.when(~kind[m].isin("STRING", "BOOLEAN"), F.col(f"_v_{m}")) for m in measures}
    if repair:
        for m in measures:
            text = F.col(f"_s_{m}")
            numbers[m] = F.coalesce(numbers[m], F.when((kind[m] == "STRING") & text.rlike(PLAIN_NUMBER), text.try_cast("double")))
    symbol, ts_text = (F.when(kind[f] == "STRING", F.col(f"_v_{f}")) for f in ("symbol", "timestamp"))
    stage = typed.select(
        *keep,
        "_text",
        "is_object",
        "_t_symbol",
        "_t_timestamp",
        F.when(F.col("is_object"), ts_text).alias("timestamp_text"),
        symbol.alias("symbol"),
        *[finite(numbers[m]).alias(m) for m in measures],
        *[(numbers[m].isNull() & (kind[m] != "VOID")).alias(f"_bad_{m}") for m in measures],
        (utc_event_time if repair else parse_event_time)(ts_text).alias("timestamp"),
    )
    return stage.select(
        *keep, "is_object", "timestamp_text", "symbol", *measures, "timestamp", failed_check(measures).alias("reason")
    )


def valid_rows(decoded: DataFrame, measures: list[str], dedupe: bool = True) -> DataFrame:
    """Valid decoded rows, one per distinct record.

    Copies of a record decode alike, so duplicates are dropped after decoding,
    when the payload bytes are no longer carried through the shuffle.
    """
    rows = decoded.filter(F.col("reason").isNull()).select(
        *RECORD_KEY, "broker_ts", "symbol", *measures, "timestamp"
    )
    return rows.dropDuplicates(RECORD_KEY) if dedupe else rows


def decode_prices(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid price rows: record key, broker_ts, symbol, four prices, timestamp."""
    return valid_rows(decode_feed(raw, PRICE_MEASURES), PRICE_MEASURES, dedupe)


def decode_volumes(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid volume rows: record key, broker_ts, symbol, volume, timestamp."""
    return valid_rows(decode_feed(raw, VOLUME_MEASURES), VOLUME_MEASURES, dedupe)


def rejected_records(raw: DataFrame, measures: list[str]) -> DataFrame:
    """Invalid records with the payload as stored and the failed check."""
    decoded = decode_feed(raw, measures).filter(F.col("reason").isNotNull())
    return decoded.select(*RECORD_KEY, "value", "reason").dropDuplicates(RECORD_KEY)


def event_times(raw: DataFrame) -> DataFrame:
    """Event-time text and parsed value of every JSON-object record."""
    decoded = decode_feed(raw, [])
    rows = decoded.filter("is_object").select(*RECORD_KEY, "timestamp_text", "timestamp")
    return rows.dropDuplicates(RECORD_KEY)
