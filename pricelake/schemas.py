"""Table schemas of the lake.

Bar times carry no zone (exchange-local wall time, TIMESTAMP_NTZ); arrival
times are instants (TIMESTAMP).
"""

from pyspark.sql import types as T

LANDED_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

TRADE_TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DOWNLOAD_ROWS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Datetime", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
        T.StructField("Dividends", T.DoubleType()),
    ]
)

BAR_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Bronze: conformed bars tagged with their symbol.
BRONZE = T.StructType(
    [
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
    ]
)

SILVER_COLUMNS = ["ticker", "trade_date", "price"]
FEATURE_COLUMNS = ["moving_avg_7d", "moving_avg_30d", "volatility_30d", "high_30d", "low_30d"]
GOLD_COLUMNS = SILVER_COLUMNS + FEATURE_COLUMNS
OHLCV = ["Open", "High", "Low", "Close", "Volume"]
