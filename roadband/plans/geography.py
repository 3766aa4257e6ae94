"""Geospatial pipelines: maps, hotspots and proximity analysis."""

from pyspark.sql import DataFrame, SparkSession

from roadband.reports import hotspots, maps
from roadband.sources.dataset import Dataset
from roadband.sources.history import filter_geolocated, with_history_column_names
from roadband.sources.predictions import id_keyed


def risk_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all current predictions into map cells at three zoom levels."""
    return maps.aggregate_cells_by_zoom(id_keyed(Dataset(spark, data_dir).writes))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of the stored table, stratified so that every region and band appears."""
    return maps.stratified_point_sample(Dataset(spark, data_dir).stored)


def risk_surface_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict risk with the current model on a fine grid around all historical accidents."""
    dataset = Dataset(spark, data_dir)
    return maps.risk_surface(
        filter_geolocated(dataset.history), dataset.current_model()
    )


def top_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 small grid cells per year by number of severe accidents."""
    return hotspots.find_top_cells(_load_geolocated_history(spark, data_dir))


def approx_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact coordinates that occur most frequently in the accident history."""
    return with_history_column_names(
        hotspots.find_black_spots(_load_geolocated_history(spark, data_dir))
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent cells with many historical accidents into regions, such as road corridors."""
    return hotspots.find_dense_regions(_load_geolocated_history(spark, data_dir))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster historical accident locations into 16 zones for regional views and models."""
    return hotspots.cluster_zones(_load_geolocated_history(spark, data_dir))


def nearby_past_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and severity of historical reports within 100 metres of each stored prediction."""
    predictions_df = Dataset(spark, data_dir).stored.select(
        "accident_uuid", "predicted_risk", "latitude", "longitude"
    )
    return hotspots.with_nearby_accident_stats(
        predictions_df, _load_geolocated_history(spark, data_dir)
    ).drop("latitude", "longitude")


def linked_accident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids reported within 200 metres and ten minutes of each other, such as duplicates and secondary crashes."""
    return hotspots.find_linked_groups(_load_geolocated_history(spark, data_dir))


def _load_geolocated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_geolocated(Dataset(spark, data_dir).history)
