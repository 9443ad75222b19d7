"""Runnable jobs, one per result table.

Each job takes a session and the folder holding the marketplace tables as
``<name>.parquet`` and returns a lazy DataFrame. Jobs that build a feature
table also write it as a new snapshot under the lake folder
(``marketlens.session.lake_dir``), in a subfolder per source (``output_dir``),
and return the written table, which cuts the lineage for later readers."""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (approx, baskets, customers, forecast, geo, model, nearest, orders, payments,
                                  places, prices, products, reports, reviews, sellers, sentiment, spells,
                                  stats, track_record, waiting, what_if)
from marketlens.plans.refresh import refresh_feature_tables, table_figures
from marketlens.session import lake_dir, shared_dir
from marketlens.sources.catalog import load_catalog, read_table
from marketlens.sources.csv_export import export_csv_catalog
from marketlens.sources.files import list_folder
from marketlens.sources.properties import property_types, with_properties, write_typed_events
from marketlens.sources.validation import validate_catalog

NUMERIC_TRAINING_COLUMNS = [
    "wait_time", "expected_wait_time", "delay_vs_expected", "dim_is_five_star",
    "dim_is_one_star", "review_score", "number_of_items", "number_of_sellers",
    "revenue", "freight_value"]


# The forecast learns from deliveries before this moment and tells purchases from then on.
FORECAST_FROM = "2023-04-01 00:00:00"


def output_dir(spark: SparkSession, source_dir: str) -> str:
    """The lake folder for results built from ``source_dir``: its base name
    plus a short digest of the full path, so results of different sources
    never replace each other while reruns over one source do."""
    source = source_dir.rstrip("/")
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:8]
    return f"{lake_dir(spark)}/{posixpath.basename(source) or 'root'}-{digest}"


def write_table(df: DataFrame, spark: SparkSession, name: str, source_dir: str) -> DataFrame:
    """Write a result table built from ``source_dir`` as a new snapshot,
    ``<output>/<name>/run=<time>-<id>``, and return the written copy.

    Snapshots are never overwritten, so a DataFrame returned by an earlier
    run keeps reading the files it was planned on; ``latest_table`` finds the
    newest one, and reading ``<output>/<name>`` gives every run with its
    ``run`` column. Removing old runs is left to the lake's retention."""
    run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    path = f"{output_dir(spark, source_dir)}/{name}/run={run}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def latest_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The newest snapshot of result table ``name`` built from ``source_dir``."""
    folder = f"{output_dir(spark, source_dir)}/{name}"
    runs = sorted(entry for entry, is_dir in list_folder(spark, folder)
                  if is_dir and entry.startswith("run="))
    if not runs:
        raise FileNotFoundError(f"no run of {name} under {folder}")
    return spark.read.parquet(f"{folder}/{runs[-1]}")


def materialize(df: DataFrame, spark: SparkSession, name: str, source_dir: str) -> DataFrame:
    """Compute ``df`` once for a job that reads it many times (an iterative
    fit, several aggregates): a reliable checkpoint into the shared folder,
    or a written table when no checkpoint folder is set."""
    if shared_dir(spark, required=False):
        return df.checkpoint(eager=True)
    return write_table(df, spark, name, source_dir)


def _training_for_fits(spark: SparkSession, source_dir: str, columns: list[str]):
    """The given columns of the order training table, computed once for jobs
    that read them again and again."""
    table = orders.order_training(load_catalog(spark, source_dir), with_distance="distance_km" in columns)
    return materialize(table.select(*columns), spark, "order_features_for_fits", source_dir)


# Geo

def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean latitude and longitude of every point of each zip prefix."""
    return geo.zip_centroids(load_catalog(spark, source_dir)["geolocation"])


def item_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller-to-customer great-circle km per order line whose two prefixes are located."""
    return geo.item_distances(load_catalog(spark, source_dir))


# Orders

def order_timedeltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wait, promised wait and floored lateness in days of each delivered order."""
    return orders.order_timedeltas(load_catalog(spark, source_dir), is_delivered=True)


def order_timedeltas_all_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wait, promised wait and floored lateness in days of every order."""
    return orders.order_timedeltas(load_catalog(spark, source_dir), is_delivered=False)


def order_first_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reviewed order's first review with star flags and text."""
    return orders.order_reviews(load_catalog(spark, source_dir))


def order_item_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of line numbers per order (the training tables' item figure)."""
    return orders.order_item_count(load_catalog(spark, source_dir))


def order_item_count_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines per order, a re-sent copy counted once."""
    return orders.order_item_count(load_catalog(spark, source_dir), corrected=True)


def order_seller_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sellers per order."""
    return orders.order_seller_count(load_catalog(spark, source_dir))


def order_revenue_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed price and freight per order."""
    return orders.order_revenue_freight(load_catalog(spark, source_dir))


def order_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean seller-to-customer km over each order's located lines."""
    return orders.order_distance(load_catalog(spark, source_dir))


def order_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered-order training table, written as ``order_features``."""
    table = orders.order_training(load_catalog(spark, source_dir))
    return write_table(table, spark, "order_features", source_dir)


def order_training_all_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order training table over every status, written as ``order_features_all_status``."""
    table = orders.order_training(load_catalog(spark, source_dir), is_delivered=False)
    return write_table(table, spark, "order_features_all_status", source_dir)


def order_training_with_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered-order training table plus mean distance, written as
    ``order_features_with_distance``."""
    table = orders.order_training(load_catalog(spark, source_dir), with_distance=True)
    return write_table(table, spark, "order_features_with_distance", source_dir)


# Sellers

def seller_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and state of every seller as stored."""
    return sellers.seller_features(load_catalog(spark, source_dir))


def seller_timedeltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-weighted mean durations per seller over delivered orders."""
    return sellers.seller_timedeltas(load_catalog(spark, source_dir), is_delivered=True)


def seller_timedeltas_all_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-weighted mean durations per seller over every order."""
    return sellers.seller_timedeltas(load_catalog(spark, source_dir), is_delivered=False)


def seller_active_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sale per seller and the months between them."""
    return sellers.seller_active_dates(load_catalog(spark, source_dir))


def seller_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, item figure, revenue and both per order, per seller."""
    return sellers.seller_quantities(load_catalog(spark, source_dir))


def seller_quantities_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller quantities with re-sent lines counted once and true line counts."""
    return sellers.seller_quantities(load_catalog(spark, source_dir), corrected=True)


def seller_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star counts, mean score and shares per seller over line x review rows."""
    return sellers.seller_review_score(load_catalog(spark, source_dir))


def seller_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller training table, written as ``seller_features``."""
    table = sellers.seller_training(load_catalog(spark, source_dir))
    return write_table(table, spark, "seller_features", source_dir)


# Products and categories

def product_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """English category, mass and volume of every product."""
    return products.product_listing(load_catalog(spark, source_dir))


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, mean price and orders x mean price per product."""
    return products.product_sales(load_catalog(spark, source_dir))


def product_sales_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sales over distinct lines, revenue as the sum of prices."""
    return products.product_sales(load_catalog(spark, source_dir), corrected=True)


def product_review_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-review star shares and mean score per product."""
    return products.product_review_features(load_catalog(spark, source_dir))


def product_wait_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean wait of the delivered orders holding each product."""
    return products.product_wait_time(load_catalog(spark, source_dir))


def product_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product training table, written as ``product_features``."""
    table = products.product_training(load_catalog(spark, source_dir))
    return write_table(table, spark, "product_features", source_dir)


def category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category summary, written as ``category_features``."""
    table = products.category_summary(load_catalog(spark, source_dir))
    return write_table(table, spark, "category_features", source_dir)


def category_summary_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category summary over distinct lines with revenue as the sum of prices."""
    return products.category_summary(load_catalog(spark, source_dir), corrected=True)


# Reviews

def review_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (review, message length, score)."""
    return reviews.review_length(load_catalog(spark, source_dir))


def review_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (review, order, English category) reachable from the lines."""
    return reviews.review_categories(load_catalog(spark, source_dir))


def review_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review table, written as ``review_features``."""
    table = reviews.review_training(load_catalog(spark, source_dir))
    return write_table(table, spark, "review_features", source_dir)


def category_review_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewed rows, mean message length and mean score per category."""
    return reviews.category_review_length(load_catalog(spark, source_dir))


def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and share per first-review score."""
    return reviews.review_score_distribution(load_catalog(spark, source_dir))


# Reports

def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, deliveries, revenue, wait and first-review score per purchase month."""
    return reports.monthly_kpis(load_catalog(spark, source_dir))


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders per seller and month, with the running revenue."""
    return reports.seller_monthly_revenue(load_catalog(spark, source_dir))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the highest revenue, ties kept."""
    return reports.top_sellers_by_revenue(load_catalog(spark, source_dir))


def top_categories_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three categories with the highest line revenue per month, ties kept."""
    return reports.top_categories_per_month(load_catalog(spark, source_dir))


def delivery_route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wait and lateness per (seller state, customer state)."""
    return reports.delivery_route_performance(load_catalog(spark, source_dir))


def late_delivery_review_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review outcomes of late against on-time delivered orders."""
    training = orders.order_training(load_catalog(spark, source_dir))
    return reports.late_delivery_review_impact(training)


def wait_time_by_distance_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wait, lateness and score per 100 km distance band."""
    training = orders.order_training(load_catalog(spark, source_dir), with_distance=True)
    return reports.wait_time_by_distance_band(training)


def seller_distance_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located lines and their mean, minimum and maximum km per seller."""
    return reports.seller_distance_profile(geo.pair_distances(load_catalog(spark, source_dir)))


def seller_state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller training figures per seller state."""
    return reports.seller_state_summary(sellers.seller_training(load_catalog(spark, source_dir)))


# Approximate aggregates

def wait_time_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched 10th, 50th and 90th wait percentiles per customer state."""
    return approx.wait_time_percentiles_approx(load_catalog(spark, source_dir))


def distinct_buyers_per_seller_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched distinct persons buying from each seller."""
    return approx.distinct_buyers_per_seller_approx(load_catalog(spark, source_dir))


def category_median_price_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched median line price per English category."""
    return approx.category_median_price_approx(load_catalog(spark, source_dir))


# Statistics and what-if

def feature_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of review score on wait time, with errors, t and p."""
    training = _training_for_fits(spark, source_dir, ["review_score", "wait_time"])
    return stats.ols_regression(training, "review_score", ["wait_time"])


def feature_regression_multi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of review score on wait, delay, sellers and distance."""
    features = ["wait_time", "delay_vs_expected", "number_of_sellers", "distance_km"]
    training = _training_for_fits(spark, source_dir, ["review_score", *features])
    return stats.ols_regression(training, "review_score", features)


def one_star_logit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logit of the one-star flag on wait and floored delay."""
    features = ["wait_time", "delay_vs_expected"]
    training = _training_for_fits(spark, source_dir, ["dim_is_one_star", *features])
    return stats.logistic_regression(training, "dim_is_one_star", features)


def five_star_logit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logit of the five-star flag on wait and floored delay."""
    features = ["wait_time", "delay_vs_expected"]
    training = _training_for_fits(spark, source_dir, ["dim_is_five_star", *features])
    return stats.logistic_regression(training, "dim_is_five_star", features)


def feature_summary_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric training columns."""
    training = _training_for_fits(spark, source_dir, NUMERIC_TRAINING_COLUMNS)
    return stats.summary_statistics(training, NUMERIC_TRAINING_COLUMNS)


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric training columns."""
    training = orders.order_training(load_catalog(spark, source_dir))
    return stats.pairwise_correlations(training, NUMERIC_TRAINING_COLUMNS)


def review_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review-score forest over the delivered-order training table with
    distance; predictions for every order, held-out ones flagged. The fitted
    forest is saved as ``<output>/review_score_model``."""
    return model.review_score_model(_training_for_fits(spark, source_dir, ["order_id", "review_score", *model.FEATURES]),
                                    model_path=f"{output_dir(spark, source_dir)}/review_score_model")


def review_text_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How positive the written reviews of each seller and product read."""
    catalog = load_catalog(spark, source_dir)
    labelled = materialize(sentiment.labelled_reviews(catalog["order_reviews"]), spark, "labelled_reviews", source_dir)
    return sentiment.sentiment_by_subject(sentiment.with_sentiment(labelled), catalog["order_items"])


def late_delivery_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each order purchased since ``FORECAST_FROM`` is to arrive late,
    as told at its purchase. How good the forecast was is written beside that
    of a constant share, as ``late_delivery_forecast_quality``."""
    features = materialize(forecast.purchase_features(load_catalog(spark, source_dir)), spark,
                           "purchase_features", source_dir)
    told = forecast.late_delivery_forecast(features, FORECAST_FROM)
    told = write_table(told, spark, "late_delivery_forecast", source_dir)
    write_table(forecast.forecast_quality(told, features, FORECAST_FROM), spark,
                "late_delivery_forecast_quality", source_dir)
    return told


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid total against price plus freight per order."""
    return payments.order_payment_reconciliation(load_catalog(spark, source_dir))


def profit_what_if(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue kept per one-star-share cutoff if sellers above it left."""
    return what_if.profit_what_if(sellers.seller_training(load_catalog(spark, source_dir)))


# Customers, places and baskets

def customer_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person with an order; written to the lake."""
    table = customers.customer_training(load_catalog(spark, source_dir))
    return write_table(table, spark, "customer_features", source_dir)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who buy in later months."""
    return customers.customer_cohort_retention(load_catalog(spark, source_dir))


def seller_track_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with its seller's record up to then; written to the lake."""
    table = track_record.seller_track_record(load_catalog(spark, source_dir))
    return write_table(table, spark, "seller_track_record", source_dir)


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by month, state and category with all subtotals; written to the lake."""
    return write_table(reports.dashboard_cube(load_catalog(spark, source_dir)), spark, "dashboard", source_dir)


def place_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One standard city and state per zip prefix; written to the lake."""
    return write_table(places.place_directory(load_catalog(spark, source_dir)), spark, "places", source_dir)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return baskets.products_bought_together(load_catalog(spark, source_dir))


# Prices, distances and delivery times

def price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with the price last asked for that product by that seller."""
    return prices.price_changes(load_catalog(spark, source_dir))


def nearest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three nearest sellers of each category per customer zip prefix."""
    return nearest.nearest_sellers(load_catalog(spark, source_dir))


def delivery_time_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders still waiting after each day, per customer state."""
    return waiting.delivery_time_curve(load_catalog(spark, source_dir))


def orders_in_late_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that were on their way while deliveries on their route ran late."""
    return spells.orders_in_late_spells(load_catalog(spark, source_dir))


def seller_lateness_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day on which each seller's share of late deliveries shifted."""
    return spells.seller_lateness_shift(load_catalog(spark, source_dir))


# Sources

def feature_tables_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six feature tables from one state of the raw tables, publish
    them together, and count the rows and nulls of what readers now find."""
    root = f"{output_dir(spark, source_dir)}/feature_tables"
    return table_figures(refresh_feature_tables(spark, load_catalog(spark, source_dir), root))


def catalog_export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the nine tables as CSV folders under ``<output>/csv_export``,
    replacing an earlier export; one row per table with the rows written."""
    summary = export_csv_catalog(spark, load_catalog(spark, source_dir),
                                 f"{output_dir(spark, source_dir)}/csv_export")
    return materialize(summary, spark, "csv_export_summary", source_dir)


def raw_table_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per (table, rule); quarantine and clean tables are written
    under ``<output>/validation``."""
    counts = validate_catalog(spark, load_catalog(spark, source_dir),
                              f"{output_dir(spark, source_dir)}/validation")
    return materialize(counts, spark, "validation_counts", source_dir)


def event_property_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, values and conflicts per JSON property of the events. The events
    with typed columns are written under ``<output>/event_properties/run=<id>``."""
    events = with_properties(read_table(spark, source_dir, "events"))
    types = materialize(property_types(events), spark, "event_property_types", source_dir)
    write_typed_events(events, types, f"{output_dir(spark, source_dir)}/event_properties/run={uuid.uuid4().hex}")
    return types
