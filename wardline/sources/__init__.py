"""Reading feeds and stored tables, and the catalog-backed store they load into."""

from wardline.sources.tables import TableSet, read_table, table_path

__all__ = ["TableSet", "read_table", "table_path"]
