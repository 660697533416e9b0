"""Table sources: Parquet folders of the corpus tables and headed CSV files."""

from stackmine.sources.tables import TABLES, read_table
from stackmine.sources.csv import read_metadata_csv, read_csv_inferred
from stackmine.sources.schemas import RAW_SCHEMAS

__all__ = ["TABLES", "read_table", "read_metadata_csv", "read_csv_inferred", "RAW_SCHEMAS"]
