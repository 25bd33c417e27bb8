"""Queries backed by machine learning models trained on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from storescan.models import segments
from storescan.plans import derive
from storescan.queries.inputs import read
from storescan.sources import schemas
from storescan.sources.trial import TrialWarehouse


def store_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled stores and predict a size class for every fetched store."""
    dry_run = TrialWarehouse(spark, data_dir)
    derive.classify_store_sizes(dry_run)
    return dry_run.read(schemas.SIZE_PREDICTIONS)


def sophistication_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled stores and predict a sophistication score for every store with tools."""
    dry_run = TrialWarehouse(spark, data_dir)
    derive.score_sophistication(dry_run)
    return dry_run.read(schemas.SCORE_PREDICTIONS)


def product_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the text of labeled products and predict a type for every product."""
    dry_run = TrialWarehouse(spark, data_dir)
    derive.classify_products(dry_run)
    return dry_run.read(schemas.TYPE_PREDICTIONS)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into eight segments by tool stack similarity."""
    return segments.segment_stores(*read(spark, data_dir, schemas.DETECTIONS))


def product_text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored embedding of each current product's title and description."""
    dry_run = TrialWarehouse(spark, data_dir)
    derive.embed_products(dry_run)
    return dry_run.read(schemas.PRODUCT_EMBEDDINGS)


def store_embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's ten nearest neighbors based on product text embeddings."""
    dry_run = TrialWarehouse(spark, data_dir)
    derive.embed_products(dry_run)
    derive.find_similar_stores(dry_run)
    return dry_run.read(schemas.STORE_SIMILARITY)


def store_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's PCA coordinates; stores with similar products lie close together."""
    dry_run = TrialWarehouse(spark, data_dir)
    derive.embed_products(dry_run)
    derive.map_stores(dry_run)
    return dry_run.read(schemas.STORE_PROJECTIONS)
