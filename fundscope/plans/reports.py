"""Analytics reports over the serving table ``form_d``.

Each report is one aggregate (partial aggregation on the executors, a final merge per group),
so it scales with the number of groups, not rows. Money is summed exactly as DECIMAL, converted
to double once, and rounded with ``half_up``. Shares of a total use a window over the grouped rows,
which are few, instead of a second scan. "Clean" means ``quality_tier = 'Clean'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.numeric import half_up, safe_ratio
from fundscope.operators.quality import CLEAN_TIER

A, S, P = "total_offering_amount", "amount_sold", "pct_capital_raised"


def _whole() -> Window:
    """A window over all (grouped, hence few) rows, for shares of a total."""
    return Window.partitionBy()


def clean_rows(form_d: DataFrame) -> DataFrame:
    return form_d.where(F.col("quality_tier") == CLEAN_TIER)


def _n() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _bn(total: Column) -> Column:
    return half_up(total.cast("double") / F.lit(1e9), 2)


def _mn(total: Column) -> Column:
    return half_up(total.cast("double") / F.lit(1e6), 2)


def _avg_mn(total: Column, count: Column) -> Column:
    return half_up(safe_ratio(total, count) / F.lit(1e6), 2)


def _share(part: Column, whole: Column) -> Column:
    return half_up(safe_ratio(part.cast("double") * F.lit(100.0), whole), 2)


def _money_aggs() -> list[Column]:
    return [_n().alias("_n"), F.sum(A).alias("_a"), F.count(A).alias("_an"), F.sum(S).alias("_s")]


def fundraising_by_quarter(form_d: DataFrame) -> DataFrame:
    """Quarterly trend of Clean filings: filings, capital offered and closed, average size, close rate."""
    g = (clean_rows(form_d).where(F.col("filing_quarter").isNotNull())
         .groupBy("filing_quarter").agg(*_money_aggs()))
    return g.select(
        "filing_quarter",
        F.col("_n").alias("total_filings"),
        _bn(F.col("_a")).alias("capital_raised_bn"),
        _avg_mn(F.col("_a"), F.col("_an")).alias("avg_fund_size_mn"),
        _bn(F.col("_s")).alias("capital_closed_bn"),
        half_up(safe_ratio(F.col("_s"), F.col("_a")) * F.lit(100.0), 2).alias("close_rate_pct"),
    ).orderBy("filing_quarter")


def _capital_by_asset_class(form_d: DataFrame) -> DataFrame:
    g = clean_rows(form_d).groupBy("asset_class_group", "fund_type").agg(*_money_aggs())
    return g.select(
        "asset_class_group", "fund_type",
        F.col("_n").alias("fund_count"),
        _bn(F.col("_a")).alias("total_capital_bn"),
        _avg_mn(F.col("_a"), F.col("_an")).alias("avg_fund_size_mn"),
        _share(F.col("_a"), F.sum("_a").over(_whole())).alias("pct_of_total_capital"),
        F.col("_a").alias("_capital"),
    )


def capital_by_asset_class(form_d: DataFrame) -> DataFrame:
    """Clean capital per (asset-class group, fund type) with each pair's share of all Clean capital."""
    return (_capital_by_asset_class(form_d)
            .orderBy(F.desc_nulls_last("_capital"), F.asc_nulls_first("asset_class_group"),
                     F.asc_nulls_first("fund_type"))
            .drop("_capital"))


def _exemption_breakdown(form_d: DataFrame) -> DataFrame:
    g = clean_rows(form_d).groupBy("federal_exemption").agg(*_money_aggs())
    return g.select(
        "federal_exemption",
        F.col("_n").alias("filing_count"),
        _bn(F.col("_a")).alias("capital_raised_bn"),
        _avg_mn(F.col("_a"), F.col("_an")).alias("avg_offering_mn"),
        _share(F.col("_n"), F.sum("_n").over(_whole())).alias("share_of_filings_pct"),
    )


def exemption_breakdown(form_d: DataFrame) -> DataFrame:
    """Clean filings per federal exemption text: count, capital, average offering, share of filings."""
    return _exemption_breakdown(form_d).orderBy(F.desc("filing_count"), F.asc_nulls_first("federal_exemption"))


def _fund_size_distribution(form_d: DataFrame) -> DataFrame:
    g = clean_rows(form_d).groupBy("fund_size_bucket").agg(*_money_aggs())
    return g.select(
        "fund_size_bucket",
        F.col("_n").alias("fund_count"),
        _bn(F.col("_a")).alias("total_capital_bn"),
        _share(F.col("_n"), F.sum("_n").over(_whole())).alias("pct_of_funds"),
        _share(F.col("_a"), F.sum("_a").over(_whole())).alias("pct_of_capital"),
        F.col("_a").alias("_capital"),
    )


def fund_size_distribution(form_d: DataFrame) -> DataFrame:
    """Clean filings per size bucket: count, capital and each bucket's share of funds and capital."""
    return (_fund_size_distribution(form_d)
            .orderBy(F.desc_nulls_last("_capital"), F.asc_nulls_first("fund_size_bucket")).drop("_capital"))


def investor_concentration(form_d: DataFrame) -> DataFrame:
    """Clean filings per investor-count bucket: count, capital, average size, share of capital."""
    g = clean_rows(form_d).groupBy("investor_bucket").agg(*_money_aggs())
    return (g.select(
        "investor_bucket",
        F.col("_n").alias("fund_count"),
        _bn(F.col("_a")).alias("capital_raised_bn"),
        _avg_mn(F.col("_a"), F.col("_an")).alias("avg_fund_size_mn"),
        _share(F.col("_a"), F.sum("_a").over(_whole())).alias("pct_of_total_capital"),
        F.col("_a").alias("_capital"),
    ).orderBy(F.desc_nulls_last("_capital"), F.asc_nulls_first("investor_bucket")).drop("_capital"))


BREAKDOWNS = {
    "asset_class": ("asset_class_group", "fund_type"), "exemption": ("federal_exemption",), "fund_size": ("fund_size_bucket",),
    "investors": ("investor_bucket",), "vintage": ("filing_year", "fund_type"),
}


def breakdown_cube(form_d: DataFrame) -> DataFrame:
    """Every breakdown of Clean filings in one table and one scan: count, capital, average size, shares and close rate.

    ``breakdown`` names the columns that a row is grouped by; the others are NULL.
    """
    columns = list(dict.fromkeys(c for keys in BREAKDOWNS.values() for c in keys))
    grouped = clean_rows(form_d).groupingSets([[F.col(c) for c in keys] for keys in BREAKDOWNS.values()], *columns).agg(
        F.grouping_id().alias("_set"), *_money_aggs())
    # A column's bit is set where a row isn't grouped by it.
    sets = {sum(1 << k for k, c in enumerate(reversed(columns)) if c not in keys): name for name, keys in BREAKDOWNS.items()}
    name = F.element_at(F.create_map(*[F.lit(x) for pair in sets.items() for x in pair]), F.col("_set").cast("int"))
    whole = Window.partitionBy("_set")
    return grouped.select(
        name.alias("breakdown"), *columns, F.col("_n").alias("fund_count"), _bn(F.col("_a")).alias("capital_bn"), _avg_mn(F.col("_a"), F.col("_an")).alias("avg_fund_size_mn"),
        _share(F.col("_n"), F.sum("_n").over(whole)).alias("pct_of_funds"), _share(F.col("_a"), F.sum("_a").over(whole)).alias("pct_of_capital"),
        half_up(safe_ratio(F.col("_s"), F.col("_a")) * F.lit(100.0), 2).alias("close_rate_pct")).orderBy("breakdown", *columns)


def trailing_capital(form_d: DataFrame, days: int = 90) -> DataFrame:
    """Clean filings and capital of each filing date, and of the ``days`` days that end with it.

    Filings are totalled by date first, so the sliding frame runs over one row per date.
    """
    daily = clean_rows(form_d).groupBy("filing_date").agg(_n().alias("filings"), F.coalesce(F.sum(A), F.lit(0)).alias("_a"))
    frame = Window.orderBy(F.unix_date("filing_date")).rangeBetween(1 - days, 0)
    return daily.select("filing_date", "filings", _mn(F.col("_a")).alias("capital_mn"), F.sum("filings").over(frame).alias("trailing_filings"),
                        _bn(F.sum("_a").over(frame)).alias("trailing_capital_bn")).orderBy("filing_date")


def yoy_by_asset_class(form_d: DataFrame, first_year: int = 2022, last_year: int = 2024) -> DataFrame:
    """Clean fundraising per (year, asset-class group) for years in [first_year, last_year]."""
    g = (clean_rows(form_d).where(F.col("filing_year").between(first_year, last_year))
         .groupBy("filing_year", "asset_class_group").agg(*_money_aggs()))
    return (g.select(
        "filing_year", "asset_class_group",
        F.col("_n").alias("fund_count"),
        _bn(F.col("_a")).alias("capital_raised_bn"),
        _avg_mn(F.col("_a"), F.col("_an")).alias("avg_fund_size_mn"),
        F.col("_a").alias("_capital"),
    ).orderBy("filing_year", F.desc_nulls_last("_capital"), F.asc_nulls_first("asset_class_group"))
        .drop("_capital"))


def close_rate_by_asset_class(form_d: DataFrame) -> DataFrame:
    """Mean, min and max share of offering sold (in %) per (asset-class group, fund type), Clean rows."""
    g = (clean_rows(form_d).where(F.col(P).isNotNull())
         .groupBy("asset_class_group", "fund_type")
         .agg(_n().alias("fund_count"), F.sum(P).alias("_sp"), F.min(P).alias("_minp"), F.max(P).alias("_maxp")))
    avg = safe_ratio(F.col("_sp"), F.col("fund_count")) * F.lit(100.0)
    return (g.select(
        "asset_class_group", "fund_type", "fund_count",
        half_up(avg, 2).alias("avg_close_rate_pct"),
        half_up(F.col("_minp").cast("double") * F.lit(100.0), 2).alias("min_close_rate_pct"),
        half_up(F.col("_maxp").cast("double") * F.lit(100.0), 2).alias("max_close_rate_pct"),
        avg.alias("_avg"),
    ).orderBy(F.desc_nulls_last("_avg"), F.asc_nulls_first("asset_class_group"), F.asc_nulls_first("fund_type"))
        .drop("_avg"))


def duplicate_filings(form_d: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most repeated (stored issuer name, quarter, exemption) groups over all rows."""
    keys = ("issuer_name", "filing_quarter", "federal_exemption")
    g = form_d.groupBy(*keys).agg(_n().alias("filing_count"), F.sum(A).alias("_a")).where(F.col("filing_count") > 1)
    return (g.select(*keys, "filing_count", _mn(F.col("_a")).alias("total_offered_mn"))
            .orderBy(F.desc("filing_count"), *[F.asc_nulls_first(k) for k in keys])
            .limit(top))


def quality_tier_shares(form_d: DataFrame) -> DataFrame:
    """Stored filings per quality tier with their share of all stored filings."""
    g = form_d.groupBy("quality_tier").agg(_n().alias("record_count"))
    return (g.select("quality_tier", "record_count",
                     _share(F.col("record_count"), F.sum("record_count").over(_whole())).alias("pct_of_total"))
            .orderBy(F.desc("record_count"), F.asc_nulls_first("quality_tier")))


def top_fundraises(form_d: DataFrame, top: int = 25) -> DataFrame:
    """The ``top`` largest Clean offerings (ties by id) with amounts in millions and close rate."""
    return (clean_rows(form_d)
            .orderBy(F.desc_nulls_last(A), F.asc("id"))
            .limit(top)
            .select("id", "issuer_name", "fund_type", "asset_class_group", "federal_exemption", "filing_date",
                    _mn(F.col(A)).alias("offering_mn"), _mn(F.col(S)).alias("raised_mn"),
                    half_up(F.col(P).cast("double") * F.lit(100.0), 1).alias("close_rate_pct"),
                    "num_investors"))


def vintage_cohorts(form_d: DataFrame) -> DataFrame:
    """Clean fundraising per (vintage year, fund type): targets, closed capital, overall close rate."""
    g = clean_rows(form_d).groupBy(F.col("filing_year").alias("vintage_year"), "fund_type").agg(*_money_aggs())
    return (g.select(
        "vintage_year", "fund_type",
        F.col("_n").alias("fund_count"),
        _bn(F.col("_a")).alias("total_target_bn"),
        _bn(F.col("_s")).alias("total_closed_bn"),
        half_up(safe_ratio(F.col("_s"), F.col("_a")) * F.lit(100.0), 2).alias("overall_close_rate_pct"),
        F.col("_s").alias("_closed"),
    ).orderBy(F.asc_nulls_first("vintage_year"), F.desc_nulls_last("_closed"), F.asc_nulls_first("fund_type"))
        .drop("_closed"))


def field_completeness(form_d: DataFrame) -> DataFrame:
    """Missing counts and completeness of four key fields over all stored rows, in one scan."""
    inv = F.col("num_investors")
    counts = form_d.agg(
        _n().alias("n"),
        F.count(A).alias("c0"), F.count("federal_exemption").alias("c1"),
        F.count_if(inv > 0).alias("c2"), F.count(P).alias("c3"),
        F.count_if(inv.isNull() | (inv == 0)).alias("m2"),
    )
    fields = [
        (A, F.col("n") - F.col("c0"), F.col("c0")),
        ("federal_exemption", F.col("n") - F.col("c1"), F.col("c1")),
        ("num_investors", F.col("m2"), F.col("c2")),
        (P, F.col("n") - F.col("c3"), F.col("c3")),
    ]
    structs = [F.struct(F.lit(name).alias("field_name"), missing.cast("bigint").alias("missing_count"),
                        complete.alias("complete"), F.lit(k).alias("o")) for k, (name, missing, complete) in enumerate(fields)]
    rows = counts.select(F.col("n").alias("total_records"), F.inline(F.array(*structs)))
    return (rows.select("field_name", "total_records", "missing_count",
                        _share(F.col("complete"), F.col("total_records")).alias("completeness_pct"), "o")
            .orderBy(F.asc_nulls_first("completeness_pct"), "o").drop("o"))


def master_extract(form_d: DataFrame) -> DataFrame:
    """Every stored filing as a flat extract for BI tools, newest first (ties by id)."""
    cols = ["issuer_name", "filing_date", "filing_year", "filing_quarter", "filing_month", "fund_type",
            "asset_class_group", "federal_exemption", "state_of_incorporation", A, S, P, "num_investors",
            "investor_bucket", "fund_size_bucket", "quality_tier", "is_duplicate", "is_outlier_offering"]
    return form_d.orderBy(F.desc_nulls_last("filing_date"), F.asc("id")).select(*cols)


def key_findings(form_d: DataFrame) -> DataFrame:
    """Headline findings (finding, label, metric_1, metric_2); an empty report adds no row."""
    peak = (fundraising_by_quarter(form_d).orderBy(F.desc("total_filings"), F.asc("filing_quarter")).limit(1)
            .select(F.lit("peak_quarter").alias("finding"), F.col("filing_quarter").alias("label"),
                    F.col("capital_raised_bn").alias("metric_1"),
                    F.col("total_filings").cast("double").alias("metric_2")))
    largest = (_capital_by_asset_class(form_d)
               .orderBy(F.desc_nulls_last("_capital"), F.asc_nulls_first("asset_class_group"),
                        F.asc_nulls_first("fund_type")).limit(1)
               .select(F.lit("largest_asset_class").alias("finding"),
                       F.concat(F.coalesce("asset_class_group", F.lit("")), F.lit(" / "),
                                F.coalesce("fund_type", F.lit(""))).alias("label"),
                       F.col("total_capital_bn").alias("metric_1"),
                       F.col("fund_count").cast("double").alias("metric_2")))
    dominant = (_exemption_breakdown(form_d)
                .orderBy(F.desc("filing_count"), F.asc_nulls_first("federal_exemption")).limit(1)
                .select(F.lit("dominant_exemption").alias("finding"), F.col("federal_exemption").alias("label"),
                        F.col("share_of_filings_pct").alias("metric_1"),
                        F.col("filing_count").cast("double").alias("metric_2")))
    concentration = (_fund_size_distribution(form_d)
                     .orderBy(F.desc_nulls_last("_capital"), F.asc_nulls_first("fund_size_bucket")).limit(1)
                     .select(F.lit("capital_concentration").alias("finding"), F.col("fund_size_bucket").alias("label"),
                             F.col("pct_of_capital").alias("metric_1"), F.col("pct_of_funds").alias("metric_2")))
    return peak.unionByName(largest).unionByName(dominant).unionByName(concentration)
