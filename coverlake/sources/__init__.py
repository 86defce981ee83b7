"""Data ingestion: input tables, landing directories, file formats and schema inference."""
