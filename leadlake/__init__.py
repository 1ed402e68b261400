"""leadlake: a Spark-native data lake for marketing-funnel feeds.

Four CSV feeds (leads, messages, appointments, ad spend) land as text. The
library reads them, types and cleans them, loads them into a day-partitioned
Parquet source layer (full or incremental), builds curated facts and
consumption KPIs, and produces the daily campaign report. Every transform is a
pure ``DataFrame -> DataFrame`` function; only the loaders and warehouse jobs
touch storage.
"""

from leadlake.feeds import FEEDS, Feed, feed

__all__ = ["FEEDS", "Feed", "feed"]
