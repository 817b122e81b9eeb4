"""Typical years: one made of real days for each series, and locations whose typical years are alike."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.calendar import month_of, year_of
from meteolake.operators.current import VALID_CURRENT_ROWS_SQL
from meteolake.operators.extremes import MONTH_DAYS
from meteolake.operators.neighbours import NEIGHBOURS
from meteolake.operators.series import SERIES
from meteolake.session import checkpoint_root

MEASURES = ("temperature_min", "temperature_max", "precipitation")
AVERAGES = ("avg_temp_min", "avg_temp_max", "avg_precip")
#: Typical years that are compared with as many others in one step, and how many of them at a time.
BLOCK, ROWS_AT_ONCE = 8192, 128


def apart_by_year(values: np.ndarray, years: np.ndarray) -> np.ndarray:
    """How far each year's values are spread from those of all years, on average over its values; one for each year.

    A value's place is the share of values that are at most as great, among its own year's and among all.
    """
    order = np.lexsort((values, years))
    values, years = values[order], years[order]
    among_all = np.searchsorted(np.sort(values), values, side="right") / len(values)
    _, start, n = np.unique(years, return_index=True, return_counts=True)
    # Equal values share the place of the last of them.
    last = np.append((values[1:] != values[:-1]) | (years[1:] != years[:-1]), True)
    ends = np.flatnonzero(last)
    among_own = (np.repeat(ends, np.diff(ends, prepend=-1)) + 1 - np.repeat(start, n)) / np.repeat(n, n)
    return np.add.reduceat(np.abs(among_own - among_all), start) / n


def typical_months(days: pa.Table) -> pa.Table:
    """The days of each month of one series in the year in which it was most typical; none unless all months have one."""
    month, year = days["month"].to_numpy(), days["source_year"].to_numpy()
    measures = [(days[x].fill_null(0).to_numpy(), days[x].is_valid().to_numpy()) for x in MEASURES]
    chosen = np.zeros(len(days), bool)
    for m in np.unique(month):
        own = np.flatnonzero(month == m)
        years, place, n = np.unique(year[own], return_inverse=True, return_counts=True)
        whole = n == MONTH_DAYS[m - 1]
        for _, known in measures:
            whole &= np.bincount(place, known[own], len(years)) > 0
        own = own[whole[place]]
        if len(own):
            score = np.round(sum(apart_by_year(values[own[known[own]]], year[own[known[own]]]) for values, known in measures), 9)
            best = years[whole][np.flatnonzero(score == score.min())[-1]]
            chosen[own[year[own] == best]] = True
    return days.filter(pa.array(chosen if chosen.sum() == sum(MONTH_DAYS) else np.zeros(len(days), bool)))


def typical_year(days: DataFrame) -> DataFrame:
    """A year of 365 real days for each series: every month comes whole from the year in which it was most typical.

    A month is typical if its values are spread like those of the same month in all years.  Only
    months without gaps are considered.  The choice is made series by series, each of which holds at
    most the days on record.
    """
    dated = days.select(*SERIES, month_of("date").alias("month"), F.dayofmonth("date").alias("day"), year_of("date").alias("source_year"), *MEASURES)
    return dated.where("NOT (month = 2 AND day = 29)").groupBy(*SERIES).applyInArrow(typical_months, dated.schema)


def nearest_of_block(places: pa.Table, others: pa.Table, size: int, n: int) -> pa.Table:
    """The `n` most alike of `others` for each of `places`, ties to the smaller id; traits have `size` values.

    A matrix product tells roughly how far all pairs are apart.  Pairs that may be among the nearest are then
    measured exactly.
    """
    matrix = lambda table: table["traits"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), size)
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(places) and len(others):
        own, theirs = matrix(places), matrix(others)
        own_ids, their_ids = places["kind"].to_numpy(), others["location_id"].to_numpy()
        own_lengths, their_lengths = (own**2).sum(axis=1), (theirs**2).sum(axis=1)
        for start in range(0, len(own), ROWS_AT_ONCE):
            rows = slice(start, start + ROWS_AT_ONCE)
            squares = own_lengths[rows, None] + their_lengths - 2 * own[rows] @ theirs.T
            last = min(n, len(theirs)) - 1
            error = 1e-12 * (own_lengths[rows] + their_lengths.max())
            limit = (np.sqrt(np.maximum(np.partition(squares, last, axis=1)[:, last], 0) + error) + 2e-9) ** 2 + error
            i, j = np.nonzero(squares <= limit[:, None])
            distance = np.round(np.sqrt(((own[rows][i] - theirs[j]) ** 2).sum(axis=1)), 9)
            order = np.lexsort((their_ids[j], distance, i))
            i, j, distance = i[order], j[order], distance[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < n
            found.append((own_ids[rows][i[first]], their_ids[j[first]], distance[first]))
    return pa.table(dict(zip(("kind", "neighbour_id", "distance"), map(np.concatenate, zip(*found)))))


def climate_analogues(climatology: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """The `n` other locations whose typical year is most like each location's own.

    Typical years have too many values to be sorted into cells, so all are compared, block by block.  Equal
    ones are compared once: of these, only the `n` + 1 with the smallest ids can be among anyone's nearest.
    """
    checkpoint_root(climatology.sparkSession)
    full = (climatology.dropna(subset=["month", *AVERAGES]).groupBy("location_id")
            .agg(F.sort_array(F.collect_list(F.struct("month", *AVERAGES))).alias("year")).where(F.size("year") == 12).checkpoint())
    bounds = full.select(F.inline("year")).agg(
        *(f(x).alias(f"{name}_{x}") for x in AVERAGES for name, f in (("sd", F.stddev_pop), ("low", F.min), ("high", F.max)))).first()
    varying = [x for x in AVERAGES if bounds[f"low_{x}"] != bounds[f"high_{x}"]]
    scale = math.sqrt(12 * max(len(varying), 1))
    # Averages of the same days can differ in their last digits.
    part = lambda x: F.transform("year", lambda m: F.round(m[x] / F.lit(bounds[f"sd_{x}"] * scale), 12) + F.lit(0.0))
    years = full.select("location_id", F.concat(F.array().cast("array<double>"), *map(part, varying)).alias("traits"))

    alike = Window.partitionBy("traits").orderBy("location_id")
    places = years.select("*", F.first("location_id").over(alike).alias("kind"), F.row_number().over(alike).alias("nth")).checkpoint()
    compared = places.where(F.col("nth") <= n + 1)
    blocks = math.ceil(compared.count() / BLOCK) or 1
    block, every = F.pmod(F.xxhash64("location_id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = compared.where("nth = 1").select("kind", "traits", block.alias("block"), every.alias("other"))
    others = compared.select("location_id", "traits", every.alias("block"), block.alias("other"))
    size = 12 * len(varying)
    near = own.groupBy("block", "other").cogroup(others.groupBy("block", "other")).applyInArrow(
        lambda left, right: nearest_of_block(left, right, size, n + 1), "kind long, neighbour_id long, distance double")
    place = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("distance", "neighbour_id"))
    nearest = near.withColumn("place", place("kind")).where(F.col("place") <= n + 1).drop("place")
    return (places.select("location_id", "kind").join(nearest, "kind").where("location_id != neighbour_id")
            .withColumn("rank", place("location_id")).where(F.col("rank") <= n)
            .select("location_id", "rank", F.col("neighbour_id").alias("analogue_id"), "distance"))


# DuckDB statements stating what the operators above return, by comparing every value and every pair.
TYPICAL_YEAR_SQL = f"""
WITH d AS (
  SELECT location_id, member, month(date) AS m, day(date) AS dom, year(date) AS y, temperature_min, temperature_max, precipitation
  FROM ({VALID_CURRENT_ROWS_SQL}) WHERE date IS NOT NULL AND NOT (month(date) = 2 AND day(date) = 29)),
whole AS (
  SELECT location_id, member, m, y FROM d GROUP BY ALL
  HAVING count(*) = day(last_day(make_date(2023, CAST(m AS INTEGER), 1)))
     AND count(temperature_min) > 0 AND count(temperature_max) > 0 AND count(precipitation) > 0),
v AS (UNPIVOT (SELECT * FROM d JOIN whole USING (location_id, member, m, y))
      ON temperature_min, temperature_max, precipitation INTO NAME measure VALUE v),
shares AS (
  SELECT a.location_id, a.member, a.m, a.y, a.measure, a.dom,
         abs(count(*) FILTER (b.y = a.y AND b.v <= a.v) / count(*) FILTER (b.y = a.y) - count(*) FILTER (b.v <= a.v) / count(*)) AS apart
  FROM v a JOIN v b ON a.location_id = b.location_id AND a.member = b.member AND a.m = b.m AND a.measure = b.measure GROUP BY ALL),
means AS (SELECT location_id, member, m, y, measure, avg(apart) AS apart FROM shares GROUP BY ALL),
scores AS (SELECT location_id, member, m, y, round(sum(apart), 9) AS score FROM means GROUP BY ALL),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY location_id, member, m ORDER BY score, y DESC) = 1)
SELECT location_id, member, CAST(m AS INTEGER) AS month, CAST(dom AS INTEGER) AS day, CAST(y AS INTEGER) AS source_year,
       temperature_min, temperature_max, precipitation
FROM d JOIN best USING (location_id, member, m, y) QUALIFY count(*) OVER (PARTITION BY location_id, member) = 365
"""

CLIMATE_ANALOGUES_SQL = f"""
WITH s AS (
  SELECT location_id, year(date) AS y, month(date) AS m, avg(temperature_min) AS lo, avg(temperature_max) AS hi, avg(precipitation) AS pr
  FROM ({VALID_CURRENT_ROWS_SQL}) WHERE date IS NOT NULL GROUP BY ALL),
a AS (SELECT location_id, m, avg(lo) AS lo, avg(hi) AS hi, avg(pr) AS pr FROM s GROUP BY ALL),
c AS (SELECT * FROM a QUALIFY count(lo + hi + pr) OVER (PARTITION BY location_id) = 12),
z AS (SELECT location_id, m, lo / (SELECT stddev_pop(lo) FROM c) AS lo, hi / (SELECT stddev_pop(hi) FROM c) AS hi,
             pr / (SELECT stddev_pop(pr) FROM c) AS pr FROM c),
pairs AS (
  SELECT a.location_id, b.location_id AS analogue_id,
         sqrt(avg((pow(a.lo - b.lo, 2) + pow(a.hi - b.hi, 2) + pow(a.pr - b.pr, 2)) / 3)) AS distance
  FROM z a JOIN z b ON a.m = b.m AND a.location_id <> b.location_id GROUP BY ALL)
SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY round(distance, 9), analogue_id) AS INTEGER) AS rank,
       analogue_id, distance
FROM pairs QUALIFY rank <= 5
"""
