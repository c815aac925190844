"""Datasets behind the four dashboard pages.

Every function takes the cleaned bookings, usually after
:func:`apply_filters` has applied the user's year, city and department
selections. Rows with a NULL group key are left out and sums over nothing
are 0, as a chart shows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import band_dashboard, crisis_keyword, label_bool, pct, ratio
from carelens.operators.measures import attended, booked, mean, rows, sum0, with_share
from carelens.session import checkpointed

MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
ALL_YEARS = "Both"
ALL_CITIES = "All Cities"
TOP_CRISIS_K = 10


def month_abbreviation(month_num: Column) -> Column:
    return F.date_format(F.make_date(F.lit(2000), month_num, F.lit(1)), "MMM")


def add_dashboard_calendar(v: DataFrame) -> DataFrame:
    """Add the dashboard's calendar columns: short month name, full weekday
    name and ISO week (year and month number are already on the table)."""
    d = F.col("appointment_date")
    return v.withColumns(
        {
            "month_short": F.date_format(d, "MMM"),
            "weekday_name": F.date_format(d, "EEEE"),
            "iso_week": F.weekofyear(d),
        }
    )


# --- filters -------------------------------------------------------------------

def apply_filters(v: DataFrame, years=None, cities=None, departments=None) -> DataFrame:
    """Keep rows whose year, city and department are in the selected lists.

    An empty list, a years list containing ``Both`` or a cities list
    containing ``All Cities`` selects everything; matching is exact and a
    NULL value never matches a non-empty list. The filters sit above the
    cleaning steps, never below them, because a filter on raw rows would
    change the medians and name donors the cleaning derives.
    """
    out = v
    years = list(years or [])
    cities = list(cities or [])
    departments = list(departments or [])
    if years and ALL_YEARS not in years:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    if cities and ALL_CITIES not in cities:
        out = out.where(F.col("city").isin(cities))
    if departments:
        out = out.where(F.col("department").isin(departments))
    return out


def filter_options(v: DataFrame) -> DataFrame:
    """Distinct non-null years, cities and departments the dashboard offers,
    ranked within each option (years numerically, text by code point)."""
    entries = F.array(
        F.struct(F.lit("year").alias("option"), F.col("year").cast("string").alias("value"), F.col("year").alias("num")),
        F.struct(F.lit("city").alias("option"), F.col("city").alias("value"), F.lit(None).cast("int").alias("num")),
        F.struct(
            F.lit("department").alias("option"), F.col("department").alias("value"), F.lit(None).cast("int").alias("num")
        ),
    )
    distinct = (
        v.select(F.inline(entries))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    rank = Window.partitionBy("option").orderBy("num", "value")
    return distinct.select("option", "value", F.row_number().over(rank).alias("position")).orderBy("option", "position")


# --- executive overview --------------------------------------------------------

KPI_METRICS = ["appointments", "revenue", "attendance_pct", "avg_satisfaction", "avg_wait"]


def yoy_kpis(v: DataFrame) -> DataFrame:
    """Headline figures of the latest year beside the year before.

    ``delta`` is current - previous when previous > 0, otherwise 0 for
    appointments and revenue and NULL for the rest; ``direction`` compares
    the two values, where a lower wait is better. No rows give no output.
    """
    per_year = v.where(F.col("year").isNotNull()).groupBy("year").agg(
        rows().alias("appointments"),
        sum0("revenue").alias("revenue"),
        pct(attended(), rows()).alias("attendance_pct"),
        mean("satisfaction_score").alias("avg_satisfaction"),
        mean("wait_time_days").alias("avg_wait"),
    )
    latest = F.max("year").over(Window.partitionBy())
    tagged = per_year.withColumn("_latest", latest).where(
        (F.col("year") == F.col("_latest")) | (F.col("year") == F.col("_latest") - 1)
    )
    is_cur = F.col("year") == F.col("_latest")
    pairs = tagged.agg(
        F.max("_latest").alias("year"),
        *[F.max(F.when(is_cur, F.col(m).cast("double"))).alias(f"cur_{m}") for m in KPI_METRICS],
        *[F.max(F.when(~is_cur, F.col(m).cast("double"))).alias(f"prev_{m}") for m in KPI_METRICS],
        F.max(F.when(~is_cur, F.lit(1))).alias("_has_prev"),
    ).where(F.col("year").isNotNull())
    items = []
    for m in KPI_METRICS:
        cur = F.col(f"cur_{m}")
        prev = F.when(F.col("_has_prev") == 1, F.col(f"prev_{m}")).otherwise(F.lit(0.0))
        fallback = F.lit(0.0) if m in ("appointments", "revenue") else F.lit(None).cast("double")
        delta = F.when(prev > 0, cur - prev).otherwise(fallback)
        higher_better = m != "avg_wait"
        direction = (
            F.when(cur == prev, "unchanged")
            .when(cur > prev, "better" if higher_better else "worse")
            .otherwise("worse" if higher_better else "better")
        )
        items.append(
            F.struct(
                F.lit(m).alias("metric"),
                F.col("year").alias("year"),
                cur.alias("current_value"),
                prev.alias("previous_value"),
                delta.alias("delta"),
                direction.alias("direction"),
            )
        )
    return pairs.select(F.inline(F.array(*items)))


def monthly_trend(v: DataFrame) -> DataFrame:
    """Bookings per (year, month) for the trend line."""
    return (
        v.where(F.col("appointment_date").isNotNull())
        .groupBy("year", "month_num")
        .agg(rows().alias("appointments"))
        .select("year", "month_num", month_abbreviation(F.col("month_num")).alias("month_name"), "appointments")
        .orderBy("year", "month_num")
    )


def attendance_breakdown(v: DataFrame) -> DataFrame:
    """Attended ('Yes') versus not ('No'): count, share and the total."""
    counts = v.groupBy(label_bool("attended").alias("attended")).agg(rows().alias("count"))
    counts = counts.where(F.col("attended").isNotNull())
    out = with_share(counts, "count", total="total")
    return out.select("attended", "count", "share", F.col("total").cast("long").alias("total")).orderBy(
        F.desc("attended")
    )


def _value_counts(v: DataFrame, key: str) -> DataFrame:
    return v.where(F.col(key).isNotNull()).groupBy(key).agg(rows().alias("count"))


def type_breakdown(v: DataFrame) -> DataFrame:
    """Bookings and share per appointment type."""
    return with_share(_value_counts(v, "appointment_type"), "count").orderBy(F.desc("count"), "appointment_type")


def referral_counts(v: DataFrame) -> DataFrame:
    """Bookings per referral source."""
    return _value_counts(v, "referral_source").orderBy(F.desc("count"), "referral_source")


def satisfaction_gauge(v: DataFrame) -> DataFrame:
    """Mean satisfaction and its gauge zone: red [0, 3), yellow [3, 4), green [4, 5]."""
    avg = F.col("avg_score")
    zone = F.when((avg >= 0) & (avg < 3), "red").when((avg >= 3) & (avg < 4), "yellow").when(
        (avg >= 4) & (avg <= 5), "green"
    )
    return v.agg(mean("satisfaction_score").alias("avg_score")).withColumn("zone", zone)


def weekday_month_heatmap(v: DataFrame) -> DataFrame:
    """Bookings by weekday (rows, Monday first) and calendar month (columns), years pooled.

    Empty cells are 0; a weekday without any booking has NULL in every
    month. The seven weekday rows come from ``spark.range`` so the frame
    needs no collected input.
    """
    d = F.col("appointment_date")
    counts = (
        v.where(d.isNotNull())
        .groupBy((F.weekday(d) + 1).alias("weekday_num"))
        .pivot("month_num", list(range(1, 13)))
        .agg(rows())
    )
    month_cols = [str(m) for m in range(1, 13)]
    counts = counts.fillna(0, subset=month_cols)
    days = v.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday_num"))
    grid = days.join(F.broadcast(counts), "weekday_num", "left")
    monday = F.make_date(F.lit(2024), F.lit(1), F.lit(1))
    return grid.select(
        F.date_format(F.date_add(monday, F.col("weekday_num") - 1), "EEEE").alias("weekday"),
        "weekday_num",
        *[F.col(str(m)).cast("long").alias(MONTH_ABBREVIATIONS[m - 1]) for m in range(1, 13)],
    ).orderBy("weekday_num")


# --- clinical performance ------------------------------------------------------

def department_satisfaction(v: DataFrame) -> DataFrame:
    """Bookings and mean satisfaction per department."""
    return (
        v.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(booked().alias("appointments"), mean("satisfaction_score").alias("avg_satisfaction"))
        .orderBy("department")
    )


TREE_ROOT = "Departments"


def department_revenue_tree(v: DataFrame) -> DataFrame:
    """Department nodes under a root: revenue and attendance %, the root holding
    total revenue and the revenue-weighted mean of the department rates.

    One pass: the department rows (a handful) are gathered in one row that has
    the totals, so the root stands even without any department.
    """
    depts = (
        v.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(sum0("revenue").alias("revenue"), pct(attended(), rows()).alias("attendance_pct"))
    )
    leaf = F.struct(F.col("department").alias("node"), F.lit(TREE_ROOT).alias("parent"), "revenue", "attendance_pct")
    whole = depts.agg(
        F.collect_list(leaf).alias("leaves"),
        sum0("revenue").alias("revenue"),
        F.try_divide(F.sum(F.col("revenue") * F.col("attendance_pct")), F.sum("revenue")).alias("attendance_pct"),
    )
    root = F.struct(F.lit(TREE_ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), "revenue", "attendance_pct")
    return whole.select(F.inline(F.concat(F.array(root), "leaves"))).orderBy(F.asc_nulls_first("parent"), "node")


def therapist_performance(v: DataFrame) -> DataFrame:
    """Per therapist name: bookings, attendance %, satisfaction, revenue,
    crisis bookings (keyword test) and the dashboard band, busiest first."""
    return (
        v.where(F.col("therapist_name").isNotNull())
        .groupBy("therapist_name")
        .agg(
            booked().alias("Total_Sessions"),
            pct(attended(), rows()).alias("Att_Rate"),
            mean("satisfaction_score").alias("Avg_Sat"),
            sum0("revenue").alias("Rev_Gen"),
            F.count_if(crisis_keyword()).alias("Crisis_Sess"),
        )
        .withColumn("Performance_Band", band_dashboard("Avg_Sat"))
        .orderBy(F.desc("Total_Sessions"), "therapist_name")
    )


def workload_trendline(v: DataFrame) -> DataFrame:
    """Least-squares line of mean satisfaction on booking count, one fit per band.

    Each therapist of :func:`therapist_performance` with a band is one
    point. slope, intercept and r2 are NULL below two points or when every x
    is equal; r2 is NULL when every y is equal.
    """
    pts = therapist_performance(v).where(F.col("Performance_Band").isNotNull() & F.col("Avg_Sat").isNotNull())
    x = F.col("Total_Sessions").cast("double")
    y = F.col("Avg_Sat")
    fit = pts.groupBy("Performance_Band").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    ok = (F.col("n_points") >= 2) & (F.col("_vx") > 0)
    return fit.select(
        "Performance_Band",
        "n_points",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
    ).orderBy("Performance_Band")


def top_crisis_therapists(v: DataFrame, k: int = TOP_CRISIS_K) -> DataFrame:
    """The ``k`` therapist names with most crisis bookings, ties by name; rank 1 is the leader."""
    top = (
        therapist_performance(v)
        .select("therapist_name", "Crisis_Sess")
        .orderBy(F.desc("Crisis_Sess"), "therapist_name")
        .limit(k)
    )
    order = Window.orderBy(F.desc("Crisis_Sess"), "therapist_name")
    return top.withColumn("rank", F.row_number().over(order)).withColumn("is_leader", F.col("rank") == 1)


# --- patient insights ------------------------------------------------------------

def age_distribution(v: DataFrame) -> DataFrame:
    """Bookings and share per age group."""
    return with_share(v.groupBy("age_group").agg(rows().alias("count")), "count").orderBy("age_group")


def gender_distribution(v: DataFrame) -> DataFrame:
    """Bookings and share per patient gender."""
    return with_share(_value_counts(v, "patient_gender"), "count").orderBy(F.desc("count"), "patient_gender")


def city_revenue_per_visit(v: DataFrame) -> DataFrame:
    """Bookings, revenue and revenue per booking per city, smallest first."""
    return (
        v.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(booked().alias("count"), sum0("revenue").alias("revenue"))
        .withColumn("revenue_per_appt", ratio("revenue", "count"))
        .orderBy("count", "city")
    )


def _with_a_total(groups: DataFrame) -> DataFrame:
    """``groups`` and a row of NULLs: a rollup over no rows at all has no grand total."""
    nothing = groups.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in groups.schema])
    return groups.unionByName(nothing)


def department_city_drilldown(v: DataFrame) -> DataFrame:
    """Booking counts by department, by city within department, with subtotals and a grand total."""
    pairs = v.where(F.col("department").isNotNull() & F.col("city").isNotNull()).groupBy("department", "city").agg(rows().alias("n"))
    return (
        _with_a_total(pairs)
        .rollup("department", "city")
        .agg(F.grouping_id().alias("_g"), sum0("n").cast("long").alias("count"))
        .where((F.col("_g") == 3) | F.col("department").isNotNull())
        .select(
            F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "department").otherwise("all").alias("level"),
            "department",
            "city",
            "count",
        )
        .orderBy(F.asc_nulls_first("department"), F.asc_nulls_first("city"))
    )


def referral_attendance(v: DataFrame) -> DataFrame:
    """Bookings per referral source split into Attended and Not Attended."""
    return (
        v.where(F.col("referral_source").isNotNull())
        .groupBy("referral_source", label_bool("attended", "Attended", "Not Attended").alias("status"))
        .agg(rows().alias("count"))
        .where(F.col("status").isNotNull())
        .orderBy("referral_source", "status")
    )


def age_by_type(v: DataFrame) -> DataFrame:
    """Bookings per (age group, appointment type)."""
    return (
        v.where(F.col("appointment_type").isNotNull())
        .groupBy("age_group", "appointment_type")
        .agg(rows().alias("count"))
        .orderBy("age_group", "appointment_type")
    )


# --- financial ---------------------------------------------------------------------

def _fees_by_status():
    status = F.col("payment_status")
    fee = F.col("session_fee")
    return {
        "paid": sum0(F.when(status == "Paid", fee)),
        "pending": sum0(F.when(status == "Pending", fee)),
        "waived": sum0(F.when(status == "Waived", fee)),
        "billed": sum0(fee),
    }


def financial_kpis(v: DataFrame) -> DataFrame:
    """Collected revenue, leakage, billed fees, collection % and mean fee, one row."""
    f = _fees_by_status()
    status = F.col("payment_status")
    out = v.agg(
        sum0("revenue").alias("total_revenue"),
        sum0(F.when(status.isin("Pending", "Waived"), F.col("session_fee"))).alias("leakage"),
        f["billed"].alias("total_billed"),
        mean("session_fee").alias("avg_fee"),
    )
    collection = F.when(F.col("total_billed") > 0, pct("total_revenue", "total_billed")).otherwise(F.lit(0.0))
    return out.select("total_revenue", "leakage", "total_billed", collection.alias("collection_pct"), "avg_fee")


def revenue_waterfall(v: DataFrame) -> DataFrame:
    """Four steps from billed to collected fees with running totals; the last
    step is a total bar whose running value is that of step 3."""
    f = _fees_by_status()
    sums = v.agg(*[expr.alias(name) for name, expr in f.items()])
    billed, pending, waived, paid = (F.col(c) for c in ("billed", "pending", "waived", "paid"))
    after_pending = billed - pending
    after_waived = after_pending - waived

    def step(n, label, amount, running):
        return F.struct(
            F.lit(n).alias("step"), F.lit(label).alias("label"), amount.alias("amount"), running.alias("running")
        )

    return sums.select(
        F.inline(
            F.array(
                step(1, "Total Billed", billed, billed),
                step(2, "Pending", -pending, after_pending),
                step(3, "Waived", -waived, after_waived),
                step(4, "Net Collected", paid, after_waived),
            )
        )
    )


def monthly_fees_by_status(v: DataFrame) -> DataFrame:
    """Fees (not revenue) per calendar month and payment status, years pooled."""
    return (
        v.where(F.col("appointment_date").isNotNull() & F.col("payment_status").isNotNull())
        .groupBy("month_num", "payment_status")
        .agg(sum0("session_fee").alias("fees"))
        .select("month_num", month_abbreviation(F.col("month_num")).alias("month_name"), "payment_status", "fees")
        .orderBy("month_num", "payment_status")
    )


def payment_distribution(v: DataFrame) -> DataFrame:
    """Fees per payment status and each status's share of all fees."""
    fees = v.where(F.col("payment_status").isNotNull()).groupBy("payment_status").agg(sum0("session_fee").alias("fees"))
    return with_share(fees, "fees").orderBy(F.desc("fees"), "payment_status")


def leakage_by_department(v: DataFrame) -> DataFrame:
    """Pending plus waived fees per department that has such bookings, smallest first."""
    return (
        v.where(F.col("payment_status").isin("Pending", "Waived") & F.col("department").isNotNull())
        .groupBy("department")
        .agg(sum0("session_fee").alias("leakage"))
        .orderBy("leakage", "department")
    )


def weekly_revenue(v: DataFrame, iso_year: bool = False) -> DataFrame:
    """Revenue per (year, ISO week) with the mean over the weeks present.

    By default the year is the calendar year of the day, paired with its ISO
    week, so 2023-01-01 falls in (2023, 52); ``iso_year=True`` uses the ISO
    week-numbering year instead.
    """
    d = F.col("appointment_date")
    year = F.extract(F.lit("YEAROFWEEK"), d) if iso_year else F.year(d)
    weekly = (
        v.where(d.isNotNull())
        .groupBy(year.cast("int").alias("year"), F.weekofyear(d).alias("week"))
        .agg(sum0("revenue").alias("revenue"))
    )
    return weekly.withColumn("avg_weekly_revenue", F.avg("revenue").over(Window.partitionBy())).orderBy(
        "year", "week"
    )


CORE_STATUSES = ["Paid", "Pending", "Waived"]
GRAND_TOTAL = "Grand Total"


def financial_table(v: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Department by payment-status fee table with a ``Grand Total`` row.

    One zero-filled column per status (Paid, Pending and Waived always, any
    other status present too), ``Grand_Total`` over all statuses,
    ``Total_Billed`` = Paid + Pending + Waived, collection % and leakage.
    ``statuses`` defaults to those present (one small distinct query).
    """
    base = v.where(
        F.col("department").isNotNull() & F.col("payment_status").isNotNull() & F.col("session_fee").isNotNull()
    )
    # One row per (department, status) first; the status list and the
    # rollup then read these few stored rows, not the bookings.
    cells = checkpointed(base.groupBy("department", "payment_status").agg(F.sum("session_fee").alias("_fees")))
    if statuses is None:
        statuses = [r[0] for r in cells.select("payment_status").distinct().collect()]
    columns = _column_names(statuses)
    status, fees = F.col("payment_status"), F.col("_fees")
    table = _with_a_total(cells).rollup("department").agg(
        F.grouping_id().alias("_g"),
        *[sum0(F.when(status == s, fees)).alias(f"_fees_{i}") for i, s in enumerate(columns)],
        sum0(fees).alias("Grand_Total"),
    )
    of = {s: F.col(f"_fees_{i}") for i, s in enumerate(columns)}
    billed = of["Paid"] + of["Pending"] + of["Waived"]
    return table.where((F.col("_g") == 1) | F.col("department").isNotNull()).select(
        F.when(F.col("_g") == 1, F.lit(GRAND_TOTAL)).otherwise(F.col("department")).alias("department"),
        *[of[s].alias(name) for s, name in columns.items()],
        "Grand_Total",
        billed.alias("Total_Billed"),
        F.when(billed != 0, pct(of["Paid"], billed)).otherwise(F.lit(0.0)).alias("Collection_Rate_Pct"),
        (of["Pending"] + of["Waived"]).alias("Leakage"),
    ).orderBy(F.col("department") == GRAND_TOTAL, "department")


def _column_names(statuses: list[str]) -> dict[str, str]:
    """Column name of every status. Names must differ in more than case, so of statuses that
    don't, the core spelling keeps its name and the others get a number."""
    names: dict[str, str] = {}
    for status in [*CORE_STATUSES, *sorted(set(statuses) - set(CORE_STATUSES))]:
        same = sum(other.lower() == status.lower() for other in names)
        names[status] = f"{status}_{same + 1}" if same else status
    return dict(sorted(names.items()))


PAGES = {
    "executive_overview": [
        "yoy_kpis",
        "monthly_trend",
        "attendance_breakdown",
        "type_breakdown",
        "referral_counts",
        "satisfaction_gauge",
        "weekday_month_heatmap",
    ],
    "clinical_performance": [
        "department_satisfaction",
        "department_revenue_tree",
        "therapist_performance",
        "workload_trendline",
        "top_crisis_therapists",
    ],
    "patient_insights": [
        "age_distribution",
        "gender_distribution",
        "city_revenue_per_visit",
        "department_city_drilldown",
        "referral_attendance",
        "age_by_type",
    ],
    "financial_analysis": [
        "financial_kpis",
        "revenue_waterfall",
        "monthly_fees_by_status",
        "payment_distribution",
        "leakage_by_department",
        "weekly_revenue",
        "financial_table",
    ],
}


# Columns that tell a dataset's rows apart.
DATASET_KEYS = {
    "yoy_kpis": ["metric"],
    "monthly_trend": ["year", "month_num"],
    "attendance_breakdown": ["attended"],
    "type_breakdown": ["appointment_type"],
    "referral_counts": ["referral_source"],
    "satisfaction_gauge": [],
    "weekday_month_heatmap": ["weekday"],
    "department_satisfaction": ["department"],
    "department_revenue_tree": ["node"],
    "therapist_performance": ["therapist_name"],
    "workload_trendline": ["Performance_Band"],
    "top_crisis_therapists": ["therapist_name"],
    "age_distribution": ["age_group"],
    "gender_distribution": ["patient_gender"],
    "city_revenue_per_visit": ["city"],
    "department_city_drilldown": ["level", "department", "city"],
    "referral_attendance": ["referral_source", "status"],
    "age_by_type": ["age_group", "appointment_type"],
    "financial_kpis": [],
    "revenue_waterfall": ["step"],
    "monthly_fees_by_status": ["month_num", "payment_status"],
    "payment_distribution": ["payment_status"],
    "leakage_by_department": ["department"],
    "weekly_revenue": ["year", "week"],
    "financial_table": ["department"],
}


def as_measures(frame: DataFrame, name: str) -> DataFrame:
    """A dataset with one row per number in it: dataset, row_key, measure and value."""
    keys = DATASET_KEYS[name]
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    numbers = [c for c, kind in frame.dtypes if c not in keys and kind in ("int", "bigint", "double")]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    return frame.select(F.lit(name).alias("dataset"), key.alias("row_key"), F.inline(values))


def dataset(v: DataFrame, name: str) -> DataFrame:
    """One dataset of a page by its name."""
    return globals()[name](v)


def page_datasets(v: DataFrame, page: str) -> dict[str, DataFrame]:
    """Every dataset of one dashboard page over (already filtered) bookings."""
    return {name: dataset(v, name) for name in PAGES[page]}
