"""Build and query the quarterly data mart, a wide table derived from the star schema."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, struct, when

from marketloom.sources import storage

# Form types for quarterly and annual reports. Amendments use different form types.
QUARTERLY_FORM = "10-Q"
ANNUAL_FORM = "10-K"
# Maps each mart metric column to its source concept.
METRICS = {
    "shares_out": "EntityCommonStockSharesOutstanding",
    "eps_diluted": "EarningsPerShareDiluted",
    "revenue": "Revenues",
    "net_income": "NetIncomeLoss",
}
REPORTING_PERIOD = ("fy", "fp", "period_end")


@dataclass(frozen=True)
class StarSchema:
    """The fact and dimension tables used for analysis."""

    facts: DataFrame
    filings: DataFrame
    entities: DataFrame
    concepts: DataFrame

    @property
    def reports(self) -> DataFrame:
        """The quarterly and annual filings."""
        return self.filings.filter(col("form").isin(QUARTERLY_FORM, ANNUAL_FORM))

    @property
    def named_facts(self) -> DataFrame:
        """The facts for known concepts, with the ``concept`` name and the fact's period as a ``span`` struct."""
        concept_names = self.concepts.select("concept_id", col("name").alias("concept"))
        period = struct(
            col("period_start").alias("start"), col("period_end").alias("end")
        )
        joined_df = self.facts.join(concept_names, "concept_id")
        return joined_df.select(
            "fact_id", "accn", "concept", "unit_id", "value", period.alias("span")
        )


def quarterly_facts(star: StarSchema) -> DataFrame:
    """Return all facts from quarterly and annual reports in long format, with the filing's company and period."""
    reports = star.reports.join(star.entities.select("cik", "ticker"), "cik")
    facts = star.named_facts.join(reports, "accn")
    return facts.select(
        "fact_id", "cik", "ticker", *REPORTING_PERIOD, "concept", "value"
    )


def filing_metrics(star: StarSchema) -> DataFrame:
    """Return the maximum value of each metric for every ``accn`` that has a fact with a known concept.

    This pre-aggregates the fact table before it is joined to any table that grows with the data.
    """
    concept, value = col("concept"), col("value")
    aggregations = [
        F.max(when(concept == name, value)).alias(metric)
        for metric, name in METRICS.items()
    ]
    return star.named_facts.groupBy("accn").agg(*aggregations)


def filing_metric(star: StarSchema, metric: str) -> DataFrame:
    """Return the maximum value of one metric for each ``accn`` that reports it."""
    metric_facts = star.named_facts.filter(
        (col("concept") == METRICS[metric]) & col("value").isNotNull()
    )
    return metric_facts.groupBy("accn").agg(F.max("value").alias(metric))


def mart_quarterly(star: StarSchema) -> DataFrame:
    """Return one row per company and reporting period, with the maximum value of each metric across its filings.

    Each fact's own period and unit are ignored, so a larger prior-year or year-to-date value takes precedence.
    """
    return (
        filing_metrics(star)
        .join(star.reports, "accn")
        .groupBy("cik", *REPORTING_PERIOD)
        .agg(*[F.max(metric).alias(metric) for metric in METRICS])
        .join(star.entities, "cik")
        .select("cik", "ticker", *REPORTING_PERIOD, *METRICS)
    )


def build_mart_for_reports(
    star: StarSchema, reports: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Build the mart rows for a subset of the star schema's ``reports``.

    The reports are eagerly materialized to shared storage so that Spark knows their size. If the subset is small,
    Spark uses it to filter the facts during the scan. Either way, only facts from those reports are aggregated.
    """
    reports = storage.materialize(reports, scratch_dir)
    return mart_quarterly(
        replace(
            star, facts=star.facts.join(reports, "accn", "left_semi"), filings=reports
        )
    )


def get_metric_history(
    star: StarSchema, ticker: str, metric: str = "shares_out"
) -> DataFrame:
    """Return one mart metric for companies that match ``ticker`` exactly, oldest period first."""
    companies = star.entities.filter(col("ticker") == ticker)
    mart = build_mart_for_reports(
        replace(star, entities=companies),
        star.reports.join(companies, "cik", "left_semi"),
    )
    return mart.select("period_end", metric).orderBy(asc_nulls_last("period_end"))


def peer_revenue(star: StarSchema, industry: str, fy: int, fp: str) -> DataFrame:
    """Return company revenues for one industry and fiscal period, highest first."""
    peers = star.entities.filter(col("industry") == industry)
    reports = star.reports.filter((col("fy") == fy) & (col("fp") == fp)).join(
        peers, "cik", "left_semi"
    )
    mart = build_mart_for_reports(replace(star, entities=peers), reports)
    return mart.select("ticker", "revenue").orderBy(
        desc_nulls_last("revenue"), asc_nulls_last("ticker")
    )


def get_concept_facts(
    facts: DataFrame, concepts: DataFrame, namespace: str, name: str, year: int
) -> DataFrame:
    """Return one concept's facts for one year, using the ``year`` column of ``facts`` for partition pruning."""
    concept = concepts.filter((col("ns") == namespace) & (col("name") == name))
    return (
        facts.filter(col("year") == year)
        .join(concept, "concept_id", "left_semi")
        .select(*facts.columns)
    )
