"""When and where items were present: visits, busiest and unusual hours, items that stand out or come together.

Busy locations and pairs are cut at fixed times first. Each piece is worked out
by itself, and the few rows that are left of it are joined across the cuts, so
no task has to hold all detections of one location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.timebuckets import MS_PER_DAY, MS_PER_HOUR
from sightrank.operators.counting import count_unique
from sightrank.operators.dedup import survivors
from sightrank.operators.ranking import top_x_per_group
from sightrank.plans.common_sql import LOCATION_NAMES_CTE, PAIR_COUNTS_CTE, SURVIVORS_CTE
from sightrank.plans.counts import detections_of, locations_of, with_location_names
from sightrank.plans.top_pairs import COUNT
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.tables import checkpoint_root

R = DETECTION_ROLES
VISIT_GAP_MS = 1_800_000
NEAR_MS = 60_000
CELLS_TOGETHER = 1_440
UNUSUAL = 5


def visits(kept: DataFrame, gap_ms: int = VISIT_GAP_MS, cut_ms: int = MS_PER_DAY) -> DataFrame:
    """Visits of each (item, location): stretches of detections that follow each other within ``gap_ms``.

    Detections are joined to stretches inside time ranges of ``cut_ms`` first;
    then stretches that continue over a cut are joined. Only the last row of a
    stretch is kept, with what running values tell of the others, so no task
    holds a table of its stretches. Detections without a time make one visit
    without times.
    """
    ts, pair = ref(R.prefer[0]), [ref(R.item), ref(R.location)]
    rows = kept.select(*pair, ts.alias("start"), F.floor(ts / cut_ms).alias("range"))
    start, end, n = F.col("start"), F.col("start"), F.lit(1).cast("bigint")
    for keys in ([*pair, F.col("range")], pair):
        order = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("start"), end)
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("late", F.coalesce(start - F.lag(end).over(order) > gap_ms, start.isNotNull()))
        rows = rows.withColumn("is_last", F.coalesce(F.lead("late").over(order), F.lit(True))).withColumn("seen", F.sum(n).over(so_far))
        first = F.max(F.when(F.col("late"), F.struct("start", (F.col("seen") - n).alias("before")))).over(so_far)
        rows = rows.withColumn("first", first).where("is_last")
        count = F.col("seen") - F.coalesce(F.col("first.before"), F.lit(0))
        rows = rows.select(*pair, F.col("range"), F.col("first.start").alias("start"), end.alias("end"), count.alias("n"))
        end, n = F.col("end"), F.col("n")
    return rows.select(*pair, F.col("start").alias("visit_start_ms"), F.col("end").alias("visit_end_ms"), F.col("n").alias(COUNT))


def item_visits(spark: SparkSession, tables_dir: str, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Each visit of an item to a location, which tells many arrivals from one long stay."""
    found = visits(survivors(detections_of(spark, tables_dir), R), gap_ms)
    named = with_location_names(found, locations_of(spark, tables_dir))
    return named.select(ref(R.item), ref(R.location), ref(R.out_location), "visit_start_ms", "visit_end_ms", COUNT)


# Stretches of unique detections of a pair with gaps of half an hour at most.
ITEM_VISITS_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE}, gaps AS (
  SELECT *, timestamp_detected - lag(timestamp_detected) OVER pair AS gap FROM survivors
  WINDOW pair AS (PARTITION BY item_name, geographical_location_oid ORDER BY timestamp_detected)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap > {VISIT_GAP_MS}) OVER (
    PARTITION BY item_name, geographical_location_oid ORDER BY timestamp_detected) AS visit
  FROM gaps
), found AS (
  SELECT item_name, geographical_location_oid, min(timestamp_detected) AS visit_start_ms,
         max(timestamp_detected) AS visit_end_ms, count(*) AS detection_count
  FROM numbered GROUP BY item_name, geographical_location_oid, visit
)
SELECT f.item_name, f.geographical_location_oid, n.geographical_location,
       f.visit_start_ms, f.visit_end_ms, f.detection_count
FROM found f LEFT JOIN location_names n USING (geographical_location_oid)
"""


def peak_presence(kept: DataFrame, span_ms: int = MS_PER_HOUR, cut_ms: int = MS_PER_DAY) -> DataFrame:
    """For each location the most detections in any ``span_ms``, and the first detection at which such a span starts.

    A detection is counted in its own time range and, when a span from the
    range before can reach it, there too. A running sum adds detections at
    their time and takes them off at the end of the span that starts with
    them, so each row is read once, however many a span holds. Detections
    without a time don't count.
    """
    ts, cut = ref(R.prefer[0]), max(cut_ms, span_ms)
    own = F.floor(F.col("time") / cut)
    reached = F.when(F.col("time") - own * cut < span_ms - 1, F.array(own, own - 1)).otherwise(F.array(own))
    times = kept.where(ts.isNotNull()).select(ref(R.location), ts.alias("time")).withColumn("range", F.explode(reached))
    times = times.repartition(ref(R.location), F.col("range")).groupBy(ref(R.location), "range", "time").agg(F.count(F.lit(1)).alias("n"))

    def change(at: Column, ends: bool, n: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(ends).alias("ends"), n.alias("change"))

    come, go = change(F.col("time"), False, F.col("n")), change(F.col("time") + (span_ms - 1), True, -F.col("n"))
    changes = times.select(ref(R.location), "range", "time", F.inline(F.when(F.col("range") == own, F.array(come, go)).otherwise(F.array(come))))
    so_far = Window.partitionBy(ref(R.location), "range").orderBy("at", "ends").rowsBetween(Window.unboundedPreceding, 0)
    spans = changes.withColumn("held", F.sum("change").over(so_far) - F.col("change")).where("ends")
    best = spans.groupBy(ref(R.location)).agg(F.max(F.struct("held", -F.col("time"))).alias("best"))
    return best.select(ref(R.location), F.col("best.held").alias("peak_count"), (-F.col("best.col2")).alias("peak_start_ms"))


def peak_presence_per_location(spark: SparkSession, tables_dir: str, span_ms: int = MS_PER_HOUR) -> DataFrame:
    """The busiest hour that each location ever had, wherever on the clock it began."""
    found = peak_presence(survivors(detections_of(spark, tables_dir), R), span_ms)
    return with_location_names(found, locations_of(spark, tables_dir)).select(ref(R.location), ref(R.out_location), "peak_count", "peak_start_ms")


# The largest number of unique detections within an hour from any one of them.
PEAK_PRESENCE_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE}, spans AS (
  SELECT geographical_location_oid, timestamp_detected, count(*) OVER (
    PARTITION BY geographical_location_oid ORDER BY timestamp_detected
    RANGE BETWEEN CURRENT ROW AND {MS_PER_HOUR - 1} FOLLOWING) AS held
  FROM survivors
), best AS (
  SELECT geographical_location_oid, held AS peak_count, timestamp_detected AS peak_start_ms FROM spans
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY held DESC, timestamp_detected) = 1
)
SELECT b.geographical_location_oid, n.geographical_location, b.peak_count, b.peak_start_ms
FROM best b LEFT JOIN location_names n USING (geographical_location_oid)
"""


def distinctive_items(counted: DataFrame, x: int = 5) -> DataFrame:
    """The ``x`` items of each location whose counts exceed most what the totals of item and location suggest.

    ``counted`` has one row for each (item, location) with its count.
    """
    count, log = F.col(COUNT), F.log(F.col(COUNT) / F.col("expected_count"))
    by_location = counted.groupBy(ref(R.location).alias("__location")).agg(F.sum(count).alias("__at_location"))
    by_item = counted.groupBy(ref(R.item).alias("__item")).agg(F.sum(count).alias("__of_item"))
    everything = counted.agg(F.sum(count)).scalar()
    joined = counted.join(by_location, ref(R.location).eqNullSafe(F.col("__location"))).join(by_item, ref(R.item).eqNullSafe(F.col("__item")))
    expected = F.col("__at_location").cast("double") * F.col("__of_item") / everything
    above = joined.withColumn("expected_count", expected).where(count > F.col("expected_count")).withColumn("score", count * log)
    ranked = top_x_per_group(above, [R.location], [F.col("score").desc(), ref(R.item).asc_nulls_last()], x, R.out_rank)
    return ranked.select(ref(R.location), ref(R.out_rank), ref(R.item), count, "expected_count", "score")


def distinctive_items_per_location(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """The items that stand out at each location against the whole network."""
    found = distinctive_items(count_unique(detections_of(spark, tables_dir), R, name=COUNT), x)
    named = with_location_names(found, locations_of(spark, tables_dir))
    return named.select(ref(R.location), ref(R.out_location), ref(R.out_rank), ref(R.item), COUNT, "expected_count", "score")


# Items above their expected count, by count times the logarithm of the excess.
DISTINCTIVE_ITEMS_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE}, {PAIR_COUNTS_CTE}, expected AS (
  SELECT *, sum(detection_count) OVER (PARTITION BY geographical_location_oid)::DOUBLE
      * sum(detection_count) OVER (PARTITION BY item_name) / sum(detection_count) OVER () AS expected_count
  FROM pair_counts
), scored AS (
  SELECT *, detection_count * ln(detection_count / expected_count) AS score
  FROM expected WHERE detection_count > expected_count
), ranked AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY geographical_location_oid ORDER BY score DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM scored QUALIFY item_rank <= 5
)
SELECT r.geographical_location_oid, n.geographical_location, r.item_rank, r.item_name,
       r.detection_count, r.expected_count, r.score
FROM ranked r LEFT JOIN location_names n USING (geographical_location_oid)
"""


def items_near_each_other(kept: DataFrame, near_ms: int = NEAR_MS) -> DataFrame:
    """Pairs of items that are detected at one location within ``near_ms``, against how often chance would do it.

    Time is cut into cells of ``near_ms``. Detections in one cell are always
    near each other, so their numbers are enough. For an item that only the
    cells before and after have, its last or first time there tells which
    detections it reaches. Rows are dealt once, by place and stretch of cells,
    and only totals of item pairs leave a task. Detections without an item
    are left out; those without a place or time are near nothing.
    """
    checkpoint_root(kept.sparkSession)
    item, place, ts, width = ref(R.item), ref(R.location), ref(R.prefer[0]), max(near_ms, 1)
    cell, stretch = F.col("cell"), width * CELLS_TOGETHER
    own = cell - F.pmod(cell, F.lit(stretch))
    # The cells at both ends are also needed by the stretch next to them.
    reached = F.when(cell == own, F.array(own, own - stretch)).when(cell + width == own + stretch, F.array(own, own + stretch)).otherwise(F.array(own))
    times = kept.where(item.isNotNull()).select(place.alias("place"), item.alias("item"), ts.alias("time"))
    times = times.withColumn("cell", F.col("time") - F.pmod("time", F.lit(width))).withColumn("stretch", F.explode(reached))
    # Most detections have no other one near; they count like those without a time.
    order = Window.partitionBy("place", "stretch").orderBy("time")
    gaps = [F.col("time") - F.lag("time").over(order), F.lead("time").over(order) - F.col("time")]
    times = times.withColumn("alone", F.col("place").isNull() | F.coalesce(F.least(*gaps) > near_ms, F.lit(True)))
    times = times.where(~F.col("alone") | F.col("stretch").eqNullSafe(own))
    times = times.select("place", "stretch", "item", *[F.when(~F.col("alone"), F.col(c)).alias(c) for c in ("cell", "time")])

    group = ["place", "stretch", "cell"]
    cells = times.groupBy(*group, "item", "time").agg(F.count(F.lit(1)).alias("n")).groupBy(*group, "item")
    cells = cells.agg(F.sum("n").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"), F.collect_list(F.struct("time", "n")).alias("times"))
    never, no_times = F.lit(None).cast("bigint"), F.lit(None).cast(cells.schema["times"].dataType)

    def side(cell: Column, n: Column = never, times: Column = no_times, until: Column = never, since: Column = never) -> Column:
        return F.struct(cell.alias("cell"), n.alias("n"), times.alias("times"), until.alias("until"), since.alias("since"))

    here = side(cell, F.col("n"), F.col("times"))
    sides = F.when(cell.isNull(), F.array(here)).otherwise(F.array(here, side(cell + width, until=F.col("last") + near_ms), side(cell - width, since=F.col("first") - near_ms)))
    reach = cells.select("place", "stretch", "item", F.inline(sides)).groupBy(*group, "item")
    reach = reach.agg(F.max("n").alias("n"), F.first("times", ignorenulls=True).alias("times"), F.max("until").alias("until"), F.min("since").alias("since"))
    inside = reach.groupBy(*group).agg(F.collect_list(F.struct("item", "n", "times", "until", "since")).alias("others"))
    inside = inside.where(cell.isNull() | (F.col("stretch") == own))

    # Besides its pairs, each item gets a row without another item, for all its detections.
    nothing = F.array(F.lit(None).cast(inside.schema["others"].dataType.elementType))
    others = F.when(cell.isNotNull(), F.concat(nothing, "others")).otherwise(nothing)
    pairs = inside.select("place", F.inline("others"), others.alias("others")).where("n IS NOT NULL")
    pairs = pairs.select("place", "item", "n", "times", F.explode("others").alias("other")).where("other IS NULL OR other.item <> item")
    whole = F.array(F.struct(never.alias("time"), F.col("n").alias("n")))
    reached_times = F.when(F.expr("other IS NULL OR other.n IS NOT NULL"), whole).otherwise(F.col("times"))
    pairs = pairs.select("place", "item", "other", F.explode(reached_times).alias("at")).where("at.time IS NULL OR at.time <= other.until OR at.time >= other.since")
    counted = pairs.groupBy("place", "item", F.col("other.item").alias("other")).agg(F.sum("at.n").alias("n")).checkpoint()

    near, held = counted.where("other IS NOT NULL"), counted.where("other IS NULL").select("place", "item", F.col("n").alias("held"))
    at_place = held.groupBy("place").agg(F.sum("held").alias("all"))
    share = near.groupBy("place", "other").agg(F.sum("n").alias("n")).join(held.withColumnRenamed("item", "other"), ["place", "other"]).join(at_place, "place")
    share = share.select("place", "other", (F.col("n") / (F.col("all") - F.col("held"))).alias("share"))
    chance = held.join(share, "place").where("item <> other").groupBy("item", "other").agg(F.sum(F.col("held") * F.col("share")).alias("expected_count"))
    together = near.groupBy("item", "other").agg(F.sum("n").alias("together_count"))
    totals = held.groupBy("item").agg(F.sum("held").alias("item_count"))
    found = together.join(chance, ["item", "other"]).join(totals, "item")
    return found.select(
        F.col("item").alias(R.item), F.col("other").alias("other_item_name"), "together_count", "item_count", "expected_count",
        (F.col("together_count") / F.col("expected_count")).alias("lift"),
    )


def items_seen_together(spark: SparkSession, tables_dir: str, near_ms: int = NEAR_MS) -> DataFrame:
    """Items that are detected close to each other in place and time, such as ambulances with fire engines."""
    return items_near_each_other(survivors(detections_of(spark, tables_dir), R), near_ms)


# Detections with another item within a minute, found by joining the survivors of each location with themselves.
ITEMS_SEEN_TOGETHER_SQL = f"""
WITH {SURVIVORS_CTE}, kept AS (
  SELECT detection_oid, item_name, geographical_location_oid AS place, timestamp_detected AS ts FROM survivors WHERE item_name IS NOT NULL
), near AS (
  SELECT DISTINCT a.detection_oid, a.place, a.item_name, b.item_name AS other_item_name
  FROM kept a JOIN kept b ON a.place = b.place AND a.item_name <> b.item_name AND b.ts BETWEEN a.ts - {NEAR_MS} AND a.ts + {NEAR_MS}
), held AS (
  SELECT place, item_name, count(*) AS n, sum(count(*)) OVER (PARTITION BY place) AS at_place FROM kept GROUP BY place, item_name
), share AS (
  SELECT r.place, r.other_item_name, count(*) / any_value(h.at_place - h.n) AS share
  FROM near r JOIN held h ON h.place = r.place AND h.item_name = r.other_item_name GROUP BY r.place, r.other_item_name
), chance AS (
  SELECT h.item_name, s.other_item_name, sum(h.n * s.share) AS expected_count
  FROM held h JOIN share s ON h.place = s.place AND h.item_name <> s.other_item_name GROUP BY ALL
), together AS (
  SELECT item_name, other_item_name, count(*) AS together_count FROM near GROUP BY ALL
), totals AS (
  SELECT item_name, count(*) AS item_count FROM kept GROUP BY item_name
)
SELECT item_name, other_item_name, together_count, item_count, expected_count, together_count / expected_count AS lift
FROM together JOIN chance USING (item_name, other_item_name) JOIN totals USING (item_name)
"""


def _median(values: Column) -> Column:
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def hours_off_the_usual(kept: DataFrame, above: float = UNUSUAL) -> DataFrame:
    """Clock hours in which a location's count is far from its median at that time of day.

    The measure is the distance from the median in median distances, of 1 at
    least. Every day from the first to the last counts, also without
    detections. A group is one location and hour of the day, with one number
    for each day. Detections without a time are left out.
    """
    checkpoint_root(kept.sparkSession)
    hour = F.floor(ref(R.prefer[0]) / MS_PER_HOUR)
    hours = kept.where(hour.isNotNull()).groupBy(ref(R.location), hour.alias("hour")).agg(F.count(F.lit(1)).alias(COUNT)).checkpoint()
    ends = hours.agg(F.floor(F.min("hour") / 24).alias("first"), F.floor(F.max("hour") / 24).alias("last")).first()
    days = hours.groupBy(ref(R.location), F.pmod("hour", F.lit(24)).alias("of_day")).agg(F.collect_list(F.struct("hour", COUNT)).alias("seen"))
    all_hours = F.transform(F.sequence(*[F.lit(end).cast("bigint") for end in ends]), lambda day: day * 24 + F.col("of_day"))
    empty = F.transform(F.array_except(all_hours, F.col("seen.hour")), lambda h: F.struct(h.alias("hour"), F.lit(0).cast("bigint").alias(COUNT)))
    days = days.withColumn("seen", F.concat("seen", empty)).withColumn("usual_count", _median(F.col("seen")[COUNT]))
    days = days.withColumn("usual_spread", _median(F.transform(F.col("seen")[COUNT], lambda n: F.abs(n - F.col("usual_count")))))
    found = days.select(ref(R.location), "usual_count", "usual_spread", F.inline("seen"))
    found = found.withColumn("deviation", (F.col(COUNT) - F.col("usual_count")) / F.greatest("usual_spread", F.lit(1.0)))
    start = F.timestamp_millis(F.col("hour") * MS_PER_HOUR).alias("window_start")
    return found.where(F.abs("deviation") > above).select(ref(R.location), start, COUNT, "usual_count", "usual_spread", "deviation")


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a location had far more or far fewer unique detections than usual at that time of day."""
    found = hours_off_the_usual(survivors(detections_of(spark, tables_dir), R))
    named = with_location_names(found, locations_of(spark, tables_dir))
    return named.select(ref(R.location), ref(R.out_location), "window_start", COUNT, "usual_count", "usual_spread", "deviation")


# Counts of every clock hour against the median of their location and hour of the day.
UNUSUAL_HOURS_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE}, hours AS (
  SELECT geographical_location_oid, timestamp_detected // {MS_PER_HOUR} AS hour, count(*) AS n FROM survivors GROUP BY ALL
), days AS (
  SELECT unnest(generate_series(min(hour) // 24, max(hour) // 24)) AS day FROM hours
), slots AS (
  SELECT DISTINCT geographical_location_oid, hour % 24 AS of_day FROM hours
), filled AS (
  SELECT s.*, d.day * 24 + s.of_day AS hour, coalesce(h.n, 0) AS detection_count
  FROM slots s CROSS JOIN days d LEFT JOIN hours h
    ON h.geographical_location_oid = s.geographical_location_oid AND h.hour = d.day * 24 + s.of_day
), usual AS (
  SELECT *, median(detection_count) OVER (PARTITION BY geographical_location_oid, of_day) AS usual_count FROM filled
), spread AS (
  SELECT *, median(abs(detection_count - usual_count)) OVER (PARTITION BY geographical_location_oid, of_day) AS usual_spread FROM usual
)
SELECT s.geographical_location_oid, n.geographical_location, make_timestamp(s.hour * {MS_PER_HOUR} * 1000) AS window_start,
       s.detection_count, s.usual_count, s.usual_spread, (s.detection_count - s.usual_count) / greatest(s.usual_spread, 1) AS deviation
FROM spread s LEFT JOIN location_names n USING (geographical_location_oid)
WHERE abs(deviation) > {UNUSUAL}
"""
