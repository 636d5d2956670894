"""Jobs over a folder of analysis tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``area_records.parquet``, ``facility_records.parquet``,
``regions.parquet``, ``named_areas.parquet`` and ``indicator_groups.parquet``.
Every job reads the whole tables; nothing is sampled or capped except where a
top-n is the report itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens import session
from arealens.columns import MODEL_FEATURES
from arealens.operators import (
    bootstrap,
    components,
    current,
    expected,
    facilities,
    features,
    history,
    index,
    least_squares,
    links,
    outlines,
    peers,
    permutation,
    quality,
    rate_history,
    rates,
    regression,
    reports,
    stats,
)
from arealens.plans import analysis
from arealens.sources import ingest
from arealens.sources.tables import Tables, table_path


def _central(t: Tables, extra=()) -> DataFrame:
    return rates.area_rates(t.areas(), t.facilities(), extra)


def area_incarceration_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility population per resident of each matched area row."""
    return _central(Tables(spark, tables_dir))


def area_incarceration_rates_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Central table with all spellings of a county summed before the join."""
    t = Tables(spark, tables_dir)
    return rates.area_rates_merged(t.areas(), t.facilities())


def usable_facility_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility rows of known, non-zero population with county and population lifted."""
    return facilities.usable_facility_rows(Tables(spark, tables_dir).facilities())


def county_facility_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable facility population per region and delivered county spelling."""
    return facilities.county_facility_totals(Tables(spark, tables_dir).facilities())


def facility_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered facility county spellings and the join key built from them."""
    return facilities.facility_join_keys(Tables(spark, tables_dir).facilities())


def area_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area names per region and the area-side join key."""
    return rates.area_join_keys(Tables(spark, tables_dir).areas())


def top_rate_areas(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n areas with the highest facility population per resident."""
    return reports.top_rate_areas(_central(Tables(spark, tables_dir)), n)


def bottom_rate_areas(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n matched areas with the lowest facility population per resident."""
    return reports.bottom_rate_areas(_central(Tables(spark, tables_dir)), n)


def region_top_rate_areas(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n highest-rate areas of each region."""
    return reports.region_top_rate_areas(_central(Tables(spark, tables_dir)), n)


def named_area_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of the hand-typed list of areas, sorted by rate."""
    t = Tables(spark, tables_dir)
    return reports.named_area_comparison(_central(t), t.named_areas())


def model_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the thirteen model indicators of every central-table row, as delivered."""
    central = _central(Tables(spark, tables_dir), MODEL_FEATURES)
    return central.select("FIPS", "STATE", "COUNTY", "incarceration_rate", *MODEL_FEATURES)


def top_rate_feature_profiles(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Label and indicators of the n highest-rate rows."""
    return reports.top_rate_feature_profiles(model_feature_table(spark, tables_dir), n)


def region_most_vulnerable(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per region, the areas with the highest delivered overall vulnerability rank."""
    return reports.region_top_areas(Tables(spark, tables_dir).areas(), "RPL_THEMES", n, True)


def region_least_vulnerable(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per region, the areas with the lowest delivered overall vulnerability rank."""
    return reports.region_top_areas(Tables(spark, tables_dir).areas(), "RPL_THEMES", n, False)


def region_top_group_quarters(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per region, the areas with the highest share of residents in group quarters."""
    return reports.region_top_areas(Tables(spark, tables_dir).areas(), "EP_GROUPQ", n, True)


def region_top_socioeconomic(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per region, the areas with the highest delivered socioeconomic theme rank."""
    return reports.region_top_areas(Tables(spark, tables_dir).areas(), "RPL_THEME1", n, True)


def region_top_minority(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per region, the areas with the highest delivered minority-status theme rank."""
    return reports.region_top_areas(Tables(spark, tables_dir).areas(), "RPL_THEME3", n, True)


def _publish_deliveries(publish, records: DataFrame, out: str) -> str:
    """Apply all earlier files, then those of the newest month; returns the last version's folder."""
    month = F.date_trunc("month", "file_time")
    newest = records.agg(F.max(month)).first()[0]
    is_new = F.coalesce(month == F.lit(newest), F.lit(False))
    publish(records.where(~is_new), f"{out}/1")
    publish(records.where(is_new), f"{out}/2", f"{out}/1")
    return f"{out}/2"


def current_area_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered record of each area, written as the current area table."""
    out = session.new_run_dir(spark, "current_area_records")
    out = _publish_deliveries(analysis.publish_current_areas, Tables(spark, tables_dir).areas(), out)
    table = spark.read.parquet(f"{out}/current_areas")
    return table.select(
        "FIPS", F.col("_id").alias("oid"), "STATE", "COUNTY", "E_TOTPOP", "file_time", "versions"
    )


def current_facility_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each facility, written as the current facility table."""
    out = session.new_run_dir(spark, "current_facility_records")
    records = Tables(spark, tables_dir).facilities()
    out = _publish_deliveries(analysis.publish_current_facilities, records, out)
    table = spark.read.parquet(f"{out}/current_facilities")
    return table.select(
        "id",
        F.col("properties_FID").alias("FID"),
        "region",
        F.col("properties_COUNTY").alias("COUNTY"),
        F.col("properties_POPULATION").alias("POPULATION"),
        F.col("properties_STATUS").alias("STATUS"),
        "file_time",
        "versions",
    )


def current_area_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Central table over current area records and current facility versions only."""
    t = Tables(spark, tables_dir)
    areas = current.current_area_frame(t.areas(), ["STATE", "COUNTY", "E_TOTPOP"])
    facs = current.current_facility_frame(
        t.facilities(),
        ["properties_FID", "properties_COUNTY", "properties_POPULATION", "properties_STATUS",
         "file_name"],
    )
    return rates.area_rates(areas, facs)


def region_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiltered number of area and facility rows delivered per region."""
    t = Tables(spark, tables_dir)
    return quality.region_row_counts(t.areas(), t.facilities(), t.regions())


def indicator_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per indicator column, area rows that are null or carry the missing code."""
    return quality.indicator_missing_counts(Tables(spark, tables_dir).areas())


def repeated_area_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas delivered more than once: reloads and re-deliveries."""
    return quality.repeated_area_records(Tables(spark, tables_dir).areas())


def repeated_facility_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities delivered more than once: reloads and new versions."""
    return quality.repeated_facility_records(Tables(spark, tables_dir).facilities())


def unmatched_facility_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility county spellings whose population reaches no area."""
    t = Tables(spark, tables_dir)
    return quality.unmatched_facility_counties(t.areas(), t.facilities())


def areas_without_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas absent from the central table, with the reason."""
    t = Tables(spark, tables_dir)
    return quality.areas_without_facilities(t.areas(), _central(t))


def estimate_percent_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FIPS with every estimate and percentage column of every area row."""
    return quality.estimate_percent_columns(Tables(spark, tables_dir).areas())


def _index_frame(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """The areas' current records, merged once and written for the passes that read them."""
    frame = index.index_frame(Tables(spark, tables_dir).areas(), tuple(extra))
    return session.stage_table(spark, frame, "index_frame")


def index_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator percentages derived from estimated counts."""
    return index.index_percentages(index.index_frame(Tables(spark, tables_dir).areas()))


def index_percentile_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile rank of each indicator percentage over all areas."""
    return index.index_percentile_ranks(_index_frame(spark, tables_dir))


def index_theme_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sums of recomputed ranks per index theme."""
    return index.index_theme_sums(_index_frame(spark, tables_dir))


def index_theme_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile rank of each theme sum over all areas."""
    return index.index_theme_ranks(_index_frame(spark, tables_dir))


def index_overall_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the four theme sums per area."""
    return index.index_overall_sum(_index_frame(spark, tables_dir))


def index_overall_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile rank of the overall sum over all areas."""
    return index.index_overall_rank(_index_frame(spark, tables_dir))


def index_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-decile flags per indicator with counts per theme and overall."""
    return index.index_flags(_index_frame(spark, tables_dir))


def delivered_index_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreements between the recomputed and the delivered index, per column."""
    return index.delivered_index_check(
        _index_frame(spark, tables_dir, index.DELIVERED_CHECK_COLUMNS)
    )


def approx_index_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate indicator ranks from one quantile-sketch pass."""
    return index.approx_index_ranks(_index_frame(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.model_feature_table(t.areas(), t.facilities())


def _rates_with(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return _central(Tables(spark, tables_dir), extra)


def rate_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each model indicator with the rate."""
    return stats.rate_correlations(_features(spark, tables_dir))


def rate_correlations_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each model indicator with the rate within each region."""
    return stats.rate_correlations_by_region(_features(spark, tables_dir))


def rate_by_vulnerability_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility population per resident by decile of the delivered overall rank."""
    return stats.rate_by_vulnerability_decile(_rates_with(spark, tables_dir, ["RPL_THEMES"]))


def rate_percentile_within_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's rate percentile within its region."""
    return stats.rate_percentile_within_region(_rates_with(spark, tables_dir))


def region_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched areas, facility population and rate spread per region."""
    return stats.region_rate_summary(_rates_with(spark, tables_dir))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the rate over the whole central table."""
    return stats.approx_rate_quantiles(_rates_with(spark, tables_dir))


def approx_region_rate_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rate per region."""
    return stats.approx_region_rate_medians(_rates_with(spark, tables_dir))


def approx_distinct_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct normalised facility county names per region."""
    return stats.approx_distinct_counties(Tables(spark, tables_dir).facilities())


def train_test_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable 70/30 train-test assignment of the modelled areas."""
    return features.train_test_assignment(_features(spark, tables_dir))


def _model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table written once to the checkpoint folder for iterative fitting."""
    return session.stage_table(spark, _features(spark, tables_dir), "model_input")


def gbt_importances_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree feature importances of all thirteen indicators, fitted on all rows."""
    model = regression.fit_gbt(_model_input(spark, tables_dir), MODEL_FEATURES)
    return regression.importances_frame(spark, model, MODEL_FEATURES)


def gbt_tree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, depth and size of each tree of the all-indicator ensemble."""
    model = regression.fit_gbt(_model_input(spark, tables_dir), MODEL_FEATURES)
    return regression.tree_summary(spark, model)


def gbt_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rates of the test areas from the all-indicator model fitted on all rows."""
    table = _model_input(spark, tables_dir)
    model = regression.fit_gbt(table, MODEL_FEATURES)
    test = features.with_split(table).filter("split = 'test'")
    return regression.predict(model, test, MODEL_FEATURES).select(
        "FIPS", "incarceration_rate", "prediction"
    )


def regression_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on test areas of the all-indicator model fitted on train areas only."""
    table = features.with_split(_model_input(spark, tables_dir))
    model = regression.fit_gbt(table.filter("split = 'train'"), MODEL_FEATURES)
    scored = regression.predict(model, table.filter("split = 'test'"), MODEL_FEATURES)
    return regression.regression_metrics(scored)


def theme_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree importances for each model indicator group, written as a table."""
    t = Tables(spark, tables_dir)
    groups = features.indicator_groups(t.indicator_groups(), "model")
    table = features.model_feature_table(t.areas(), t.facilities())
    result = regression.gbt_importances_by_group(spark, table, groups)
    out = session.new_run_dir(spark, "theme_feature_importances")
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the thirteen model indicators."""
    return components.standardize(
        _features(spark, tables_dir), MODEL_FEATURES, ["FIPS", "incarceration_rate"]
    )


def _pca(spark, tables_dir, feats, k, keep=("FIPS", "incarceration_rate")):
    table = session.stage_table(
        spark, _features(spark, tables_dir).select(*keep, *feats), "pca_input"
    )
    z = components.standardize(table, feats, list(keep))
    loadings, shares = components.principal_components(z, feats, k)
    return z, loadings, shares


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings of the first three principal components of the standardised indicators."""
    _, loadings, _ = _pca(spark, tables_dir, MODEL_FEATURES, 3)
    return components.loadings_frame(spark, loadings, MODEL_FEATURES)


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of standardised variance of each of the first three components."""
    _, _, shares = _pca(spark, tables_dir, MODEL_FEATURES, 3)
    return components.shares_frame(spark, shares)


def pca_area_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area row's scores on the first three principal components."""
    keep = ("FIPS", "STATE", "COUNTY", "incarceration_rate")
    z, loadings, _ = _pca(spark, tables_dir, MODEL_FEATURES, 3, keep)
    return components.component_scores(z, MODEL_FEATURES, loadings, list(keep))


def pca_poverty_unemployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-component analysis of poverty and unemployment percentages."""
    feats = ("EP_POV", "EP_UNEMP")
    _, loadings, shares = _pca(spark, tables_dir, feats, 2)
    return components.loadings_frame(spark, loadings, feats, shares)


def composite_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole recomputed vulnerability index, written as a table with one row per area."""
    out = session.new_run_dir(spark, "composite_index")
    return spark.read.parquet(analysis.publish_composite_index(Tables(spark, tables_dir).areas(), out))


def rate_reports(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The whole analysis: top, bottom and named reports plus model importances, written."""
    return analysis.run_rate_reports(
        spark,
        table_path(tables_dir, "area_records"),
        table_path(tables_dir, "facility_records"),
        table_path(tables_dir, "named_areas"),
        table_path(tables_dir, "indicator_groups"),
        session.new_run_dir(spark, "rate_reports"),
        n,
    )


def ingest_area_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate delivered area records; write accepted, quarantined and per-file counts."""
    out = session.new_run_dir(spark, "ingest_area_files")
    return ingest.ingest_area_files(spark, Tables(spark, tables_dir).areas(), out)


def ingest_facility_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate delivered facility records; write usable, quarantined and per-file counts."""
    out = session.new_run_dir(spark, "ingest_facility_files")
    return ingest.ingest_facility_files(spark, Tables(spark, tables_dir).facilities(), out)


def facility_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable facility population per region and facility type."""
    return facilities.facility_type_totals(Tables(spark, tables_dir).facilities())


def facility_occupancy_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facility population against capacity per region."""
    return current.facility_occupancy_by_region(Tables(spark, tables_dir).facilities())


def rate_change_between_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate of each re-delivered area in its latest against its previous delivery."""
    t = Tables(spark, tables_dir)
    return current.rate_change_between_deliveries(t.areas(), t.facilities())


def monthly_facility_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility population per region at the end of each month, from the versions then in force."""
    return history.monthly_facility_population(Tables(spark, tables_dir).facilities())


def area_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area's rate over time, in runs of days without a change."""
    t = Tables(spark, tables_dir)
    return rate_history.area_rate_history(t.areas(), t.facilities())


def facility_area_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current facility with its area, by county code or else by cleaned county name."""
    t = Tables(spark, tables_dir)
    return links.facility_area_links(t.areas(), t.facilities())


def fuzzy_county_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area meant by each county name of the hand-typed feed, typing errors included."""
    t = Tables(spark, tables_dir)
    return links.fuzzy_county_links(t.facility_feed(), t.areas())


def facility_boundary_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facilities and sites of a second register whose outlines overlap."""
    t = Tables(spark, tables_dir)
    return outlines.facility_boundary_overlaps(t.facilities(), t.site_register())


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.current_observations(t.areas(), t.facilities())


def rate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear regression of the current rate on all thirteen indicators."""
    return least_squares.rate_regression(_observations(spark, tables_dir))


def correlation_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each indicator with the current rate and its 95% bootstrap interval."""
    return bootstrap.correlation_intervals(_observations(spark, tables_dir))


def peer_area_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's rate beside those of the ten areas most like it in social vulnerability."""
    return peers.peer_area_rates(_observations(spark, tables_dir))


def permutation_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss in accuracy on test areas when one indicator is shuffled."""
    return permutation.permutation_importances(_features(spark, tables_dir))


def expected_region_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility population per region beside what its areas' social vulnerability predicts."""
    t = Tables(spark, tables_dir)
    further = ["STATE", "E_TOTPOP", "TOTAL_PRISON_POP"]
    return expected.expected_region_population(
        features.current_observations(t.areas(), t.facilities(), further=further)
    )
