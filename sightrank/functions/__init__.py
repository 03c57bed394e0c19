"""Column-level helpers: quoting, orderings, seeded hashes and UTC time buckets."""

from sightrank.functions.columns import ref
from sightrank.functions.hashing import seeded_hash
from sightrank.functions.ordering import ascending, by_count_then
from sightrank.functions.timebuckets import utc_date, utc_hour_start, utc_week_start

__all__ = ["ascending", "by_count_then", "ref", "seeded_hash", "utc_date", "utc_hour_start", "utc_week_start"]
