"""Reading the raw delivery tables and reading/writing layer tables."""

from meteoframe.sources.raw import (
    SchemaMismatch,
    Tables,
    current_files,
    current_rows,
    load_tables,
    require_raw_schema,
    schema_report,
    snapshot_file,
    snapshot_rows,
)
from meteoframe.sources.layers import (
    WriteAudit,
    create_or_upsert,
    overwrite_layer,
    read_layer,
    write_partitioned,
)

__all__ = [
    "SchemaMismatch", "Tables", "current_files", "current_rows", "load_tables",
    "require_raw_schema", "schema_report", "snapshot_file", "snapshot_rows",
    "WriteAudit", "create_or_upsert", "overwrite_layer", "read_layer", "write_partitioned",
]
