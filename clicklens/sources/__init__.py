"""Readers of the three source tables and the loaders that clean them into stored tables."""

from clicklens.sources.tables import (
    read_actions,
    read_tasks,
    read_tasks_jdbc,
    read_users,
    scan_catalog_table,
    table_path,
)

__all__ = ["read_actions", "read_tasks", "read_tasks_jdbc", "read_users", "scan_catalog_table", "table_path"]
