"""Flight sensor files: name validation, current copies, readings and quarantine.

A delivered file is a row ``(file_name, content, received_at)``. A name can be
delivered more than once; the copy with the latest ``received_at`` is the
current one (copies sharing it are identical). Only valid names are parsed.

Two access paths keep the file text from being shuffled where it is not needed:

* per-reading outputs pick the current copy with one shuffle by ``file_name``
  and then explode lines locally;
* per-file and per-day summaries (quantiles and daily statistics included) parse every delivered copy where it was read
  and fold its lines into one small profile row by partial aggregation; only
  those profiles move across the cluster to pick the current copy and
  aggregate. The rare malformed lines travel with their file's profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingspan.functions import columns as C


def name_check(files: DataFrame) -> DataFrame:
    """One row per distinct file name: validity, derived fields, current copy time.

    Only ``file_name`` and ``received_at`` are read, so the scan prunes the
    file text.
    """
    per_name = (files.groupBy("file_name")
                .agg(F.max("received_at").alias("received_at"),
                     F.count(F.lit(1)).alias("copies")))
    parts = C.name_parts("file_name")
    return per_name.select(
        "file_name",
        C.name_is_valid("file_name").alias("valid"),
        parts["aircraft_id"].alias("aircraft_id"),
        parts["flight_date"].alias("flight_date"),
        parts["origin"].alias("origin"),
        parts["destination"].alias("destination"),
        parts["flight_number"].alias("flight_number"),
        "received_at",
        "copies",
    )


def invalid_names(files: DataFrame) -> DataFrame:
    """The quarantine of file names that cannot be parsed."""
    return name_check(files).where(~F.col("valid"))


def current_valid_files(files: DataFrame) -> DataFrame:
    """The current copy of every validly named file, with its derived fields.

    The name filter is applied before the shuffle, so invalid names never
    move. One exchange by ``file_name``; no name has more than a few copies,
    so no task receives a hot key.
    """
    parts = C.name_parts("file_name")
    named = files.where(C.name_is_valid("file_name")).select(
        "file_name", "content", "received_at",
        parts["aircraft_id"].alias("aircraft_id"),
        parts["flight_date"].alias("flight_date"),
        parts["origin"].alias("origin"),
        parts["destination"].alias("destination"),
        parts["flight_number"].alias("flight_number"),
    )
    latest = Window.partitionBy("file_name").orderBy(F.col("received_at").desc())
    return (named.withColumn("_copy", F.row_number().over(latest))
            .where(F.col("_copy") == 1).drop("_copy"))


def classified_lines(files: DataFrame) -> DataFrame:
    """Every line of the given files, one row each, classified.

    Adds ``line_no`` (from 1), ``line`` (one trailing CR removed), ``skip``
    (empty or header line), ``reason`` (null for a reading, else the first
    failing test: ``fields``, ``timestamp`` or ``value``) and, for readings,
    ``ts``, ``series`` and ``value``. Each step is its own projection so the
    split and the parsed fields are computed once per line rather than
    inlined into every expression that uses them.
    """
    keep = [c for c in files.columns if c != "content"]
    lines = files.select(*keep, F.posexplode(C.file_lines("content")).alias("_pos", "_raw"))
    return classified(lines.select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"),
                                   C.strip_cr("_raw").alias("line")))


def classified(lines: DataFrame) -> DataFrame:
    """Adds what ``classified_lines`` tells of each line to rows with ``line_no`` and ``line``."""
    keep = [c for c in lines.columns if c not in ("line_no", "line")]
    lines = lines.select("*", F.split("line", ";", -1).alias("_f"))
    lines = lines.select(
        *keep, "line_no", "line",
        ((F.col("line") == "") | (F.col("line") == C.HEADER_LINE)).alias("skip"),
        F.size("_f").alias("_nf"),
        F.try_element_at("_f", F.lit(1)).alias("_f1"),
        F.try_element_at("_f", F.lit(2)).alias("_f2"),
        F.try_element_at("_f", F.lit(3)).alias("_f3"))
    lines = lines.select("*", C.parse_timestamp("_f1").alias("_ts"),
                         C.parse_number("_f3").alias("_v"))
    reason = (F.when(F.col("skip"), F.lit(None).cast("string"))
              .when(F.col("_nf") != 3, F.lit("fields"))
              .when(F.col("_ts").isNull(), F.lit("timestamp"))
              .when(F.col("_v").isNull(), F.lit("value")))
    lines = lines.select("*", reason.alias("reason"))
    good = ~F.col("skip") & F.col("reason").isNull()
    return lines.select(*keep, "line_no", "line", "skip", "reason",
                        F.when(good, F.col("_ts")).alias("ts"),
                        F.when(good, F.col("_f2")).alias("series"),
                        F.when(good, F.col("_v")).alias("value"))


def keep_rows(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, decided after ``df``'s own projections.

    A plain filter would be pushed below the staged parsing projections and
    re-evaluate the whole parse inline for every line; dropping rows through
    a generator (an empty array for rows to drop) keeps the parse computed
    once.
    """
    keep = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")


def readings(files: DataFrame) -> DataFrame:
    """Typed readings of current, validly named files, keyed by the file name's day."""
    lines = classified_lines(current_valid_files(files))
    return keep_rows(lines, ~F.col("skip") & F.col("reason").isNull()).select(
        "file_name", "line_no", "aircraft_id", "flight_date", "ts", "series", "value")


def quarantined_lines(files: DataFrame) -> DataFrame:
    """Malformed lines of current, validly named files with the first failing test."""
    lines = classified_lines(current_valid_files(files))
    return keep_rows(lines, ~F.col("skip") & F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def summed_up(files: DataFrame, *summaries: Column, by: tuple[Column, ...] = ()) -> DataFrame:
    """``summaries`` (aggregates of ``value`` and ``ts``) of the current copy of each validly named file.

    With ``by``, a file has one row for each group of its lines. Lines that are
    no readings have a null ``value`` and ``ts``, and a file without readings
    keeps a row. Every delivered copy is parsed and summed up where it was
    read, so only its summary is shuffled, never its text.
    """
    named = files.where(C.name_is_valid("file_name")).select(
        "file_name", "received_at", "content", F.monotonically_increasing_id().alias("_copy"))
    per_copy = classified_lines(named).groupBy("file_name", "received_at", "_copy", *by).agg(*summaries)
    return of_current_copies(per_copy)


def of_current_copies(per_copy: DataFrame) -> DataFrame:
    """The rows of each file's latest copy (``file_name``, ``received_at``, ``_copy``), with the aircraft-day of its name."""
    newest = Window.partitionBy("file_name").orderBy(F.desc("received_at"), F.desc("_copy"))
    parts = C.name_parts("file_name")
    return (per_copy.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank", "_copy", "received_at")
            .select("*", parts["aircraft_id"].alias("aircraft_id"), parts["flight_date"].alias("flight_date")))


def file_profiles(files: DataFrame, malformed: bool = False) -> DataFrame:
    """One summary row per current, validly named file.

    With ``malformed`` on, a file's malformed lines are gathered in the same
    pass, as column ``malformed_lines`` (see ``malformed_lines``).

    Lines of every delivered copy are parsed where the copy was read and
    folded per ``(file_name, received_at)`` by a partial aggregation, so only
    one small summary row per copy crosses the network; the file text is
    never shuffled. Copies sharing a name and ``received_at`` are identical;
    their multiplicity ``k`` is the number of exploded lines divided by the
    lines of one copy, and counts and sums are divided by it. The current
    copy is then picked among the summaries with ``max_by``.
    """
    parts = C.name_parts("file_name")
    named = files.where(C.name_is_valid("file_name")).select(
        "file_name", "received_at", parts["flight_date"].alias("flight_date"),
        "content", F.size(C.file_lines("content")).alias("_lines"))
    lines = classified_lines(named)
    ok = ~F.col("skip") & F.col("reason").isNull()
    bad = ~F.col("skip") & F.col("reason").isNotNull()
    per_copy = (lines.groupBy("file_name", "received_at")
                .agg((F.count(F.lit(1)) / F.max("_lines")).alias("k"),
                     F.count_if(ok).alias("n"),
                     F.count_if(bad).alias("n_bad"),
                     F.sum(F.when(ok, F.col("value"))).alias("s"),
                     F.min("value").alias("mn"),
                     F.max("value").alias("mx"),
                     F.min("ts").alias("first_ts"),
                     F.max("ts").alias("last_ts"),
                     F.count_if(ok & (F.to_date("ts") != F.col("flight_date"))).alias("n_other"),
                     *([F.collect_set(F.when(bad, F.struct("line_no", "line", "reason"))).alias("lines")]
                       if malformed else [])))
    per_copy = per_copy.select(
        "file_name", "received_at",
        F.struct(
            (F.col("n") / F.col("k")).cast("long").alias("n"),
            (F.col("n_bad") / F.col("k")).cast("long").alias("n_bad"),
            F.coalesce(F.col("s") / F.col("k"), F.lit(0.0)).alias("s"),
            "mn", "mx", "first_ts", "last_ts",
            (F.col("n_other") / F.col("k")).cast("long").alias("n_other"),
            *(["lines"] if malformed else []),
        ).alias("p"))
    best = (per_copy.groupBy("file_name")
            .agg(F.max_by(F.struct("received_at", "p"), "received_at").alias("b")))
    parts = C.name_parts("file_name")
    return best.select(
        "file_name",
        parts["aircraft_id"].alias("aircraft_id"),
        parts["flight_date"].alias("flight_date"),
        parts["origin"].alias("origin"),
        parts["destination"].alias("destination"),
        parts["flight_number"].alias("flight_number"),
        F.col("b.received_at").alias("received_at"),
        F.col("b.p.n").alias("n_readings"),
        F.col("b.p.n_bad").alias("n_malformed"),
        F.col("b.p.s").alias("value_sum"),
        F.col("b.p.mn").alias("min_value"),
        F.col("b.p.mx").alias("max_value"),
        F.col("b.p.first_ts").alias("first_ts"),
        F.col("b.p.last_ts").alias("last_ts"),
        F.col("b.p.n_other").alias("n_other_date"),
        *([F.col("b.p.lines").alias("malformed_lines")] if malformed else []),
    )


def malformed_lines(profiles: DataFrame) -> DataFrame:
    """The malformed lines that ``file_profiles`` gathered, one row each."""
    return profiles.select("file_name", F.inline("malformed_lines"))


def daily_means(profiles: DataFrame) -> DataFrame:
    """Pooled mean of all readings per aircraft-day (not a mean of file means).

    Days whose files hold no reading are absent. Partial aggregation collapses
    a busy aircraft's files map-side, so a test-bed aircraft that owns many
    files does not overload one reducer.
    """
    return (profiles.where(F.col("n_readings") > 0)
            .groupBy("aircraft_id", "flight_date")
            .agg((F.sum("value_sum") / F.sum("n_readings")).alias("sensor_avg"),
                 F.sum("n_readings").alias("n_readings")))
